SELECT cart_id, order_date, day(order_date) AS day, month(order_date) AS month,
       year(order_date) AS year, quarter(order_date) AS quarter
FROM shop_orders
