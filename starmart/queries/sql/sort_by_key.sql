SELECT time_id::DATE AS sale_date, count(*) AS row_count,
       sum(amount_sold)::DECIMAL(28, 2) AS amount_total
FROM sales_facts GROUP BY sale_date ORDER BY sale_date NULLS LAST
