WITH mark AS (SELECT max(time_id) FROM sales_facts WHERE committed_at < '2024-07-01'),
sales AS (
    SELECT *, (committed_at < '2024-07-01' OR (FROM mark) IS NULL OR time_id > (FROM mark)) IS TRUE
           AS was_stored
    FROM sales_facts
)
SELECT time_id::DATE AS sale_date, NOT bool_and(was_stored) AS repaired,
       count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
       coalesce(sum(amount_sold) FILTER (was_stored), 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(sum(amount_sold), 0)::DECIMAL(28, 2) AS amount_after
FROM sales GROUP BY ALL
