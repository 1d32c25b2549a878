SELECT date_trunc('month', time_id)::DATE AS sale_month, prod_id, count(*) AS sale_rows,
       sum(amount_sold)::DECIMAL(28, 2) AS total_sold, avg(amount_sold) AS avg_amount
FROM sales_facts GROUP BY ALL
