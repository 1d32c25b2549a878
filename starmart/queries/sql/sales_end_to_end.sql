WITH first_run AS (SELECT * FROM sales_facts WHERE committed_at < '2024-07-01'),
fact AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM sales_facts WHERE committed_at >= '2024-07-01'
        AND (NOT EXISTS (FROM first_run) OR time_id > (SELECT max(time_id) FROM first_run))
), channels AS (
    SELECT channel_desc AS label, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
    FROM fact JOIN sales_channels USING (channel_id) GROUP BY ALL
)
SELECT 'channel_rank' AS report, *,
       dense_rank() OVER (ORDER BY total_sold DESC NULLS LAST) AS channel_rank
FROM channels
UNION ALL SELECT 'channel', *, NULL FROM channels
UNION ALL
SELECT 'year', calendar_year::VARCHAR, sum(amount_sold)::DECIMAL(28, 2), NULL
FROM fact JOIN sales_times USING (time_id) GROUP BY calendar_year
UNION ALL (
    SELECT 'top_products', prod_name, sum(amount_sold)::DECIMAL(28, 2) AS total_sold, NULL
    FROM fact JOIN sales_products USING (prod_id) GROUP BY prod_name
    ORDER BY total_sold DESC NULLS LAST, prod_name NULLS LAST LIMIT 10
)
