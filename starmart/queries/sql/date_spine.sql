SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
FROM (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM shop_orders)
