SELECT cart_id, user_id, product_id,
       CASE WHEN year(order_date) = 2024 THEN strftime(order_date, '%Y%m%d')::BIGINT END AS date_id,
       quantity, price, total, discounted_total
FROM ${parts/latest_orders}
