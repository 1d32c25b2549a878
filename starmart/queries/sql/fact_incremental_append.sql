WITH first_run AS (SELECT * FROM sales_facts WHERE committed_at < '2024-01-01')
SELECT * EXCLUDE (committed_at) FROM sales_facts
WHERE committed_at < '2024-01-01'
   OR (SELECT max(time_id) FROM first_run) IS NULL
   OR time_id > (SELECT max(time_id) FROM first_run)
