WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT min(time_id)::DATE AS first_day, max(time_id)::DATE AS last_day FROM sales_facts)
), counts AS (
    SELECT sale_date, count(time_id) AS row_count
    FROM days LEFT JOIN sales_facts ON time_id::DATE = sale_date GROUP BY sale_date
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(earlier.row_count) END FROM counts AS earlier
        WHERE counts.sale_date - earlier.sale_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM counts
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
               WHEN row_count < baseline / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM compared
