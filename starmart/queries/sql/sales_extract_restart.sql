WITH first_run AS (SELECT max(time_id) AS mark FROM sales_facts WHERE committed_at < '2024-01-01')
SELECT time_id::DATE AS sale_date, count(*) AS row_count,
       sum(amount_sold)::DECIMAL(28, 2) AS amount_total
FROM sales_facts
WHERE committed_at < '2024-01-01' OR (FROM first_run) IS NULL OR time_id > (FROM first_run)
GROUP BY ALL
