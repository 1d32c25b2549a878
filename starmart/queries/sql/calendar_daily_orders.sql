WITH days AS (SELECT DATE '2024-01-01' + unnest(range(366))::INTEGER AS date)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, day(date) AS day, month(date) AS month,
       year(date) AS year, quarter(date) AS quarter, count(order_date) AS order_lines,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM days LEFT JOIN ${parts/latest_orders} ON date = order_date GROUP BY date
