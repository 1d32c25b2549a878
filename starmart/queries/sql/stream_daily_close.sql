SELECT time_id::DATE AS sale_date, prod_id, count(*) AS sale_rows,
       sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts
WHERE committed_at < time_id::DATE + 8
  AND time_id::DATE + 8 <= (SELECT max(committed_at) FROM sales_facts)
GROUP BY ALL
