WITH target AS (SELECT * FROM sales_facts WHERE committed_at < '2024-07-01')
SELECT * FROM sales_facts WHERE committed_at >= '2024-07-01'
    AND (NOT EXISTS (FROM target) OR time_id > (SELECT max(time_id) FROM target))
