WITH after_first AS (SELECT * FROM sales_facts WHERE committed_at < '2024-01-01'),
second_start AS (SELECT max(time_id)::DATE - 30 FROM after_first),
after_second AS (
    SELECT * FROM after_first
    WHERE (FROM second_start) IS NOT NULL AND (time_id IS NULL OR time_id < (FROM second_start))
    UNION ALL
    SELECT * FROM sales_facts WHERE committed_at < '2024-07-01'
        AND ((FROM second_start) IS NULL OR time_id >= (FROM second_start))
), third_start AS (SELECT max(time_id)::DATE - 30 FROM after_second),
after_third AS (
    SELECT * FROM after_second
    WHERE (FROM third_start) IS NOT NULL AND (time_id IS NULL OR time_id < (FROM third_start))
    UNION ALL
    SELECT * FROM sales_facts WHERE (FROM third_start) IS NULL OR time_id >= (FROM third_start)
)
SELECT time_id::DATE AS sale_date, count(*) AS row_count,
       sum(amount_sold)::DECIMAL(28, 2) AS amount_total
FROM after_third GROUP BY ALL
