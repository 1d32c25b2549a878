WITH monthly AS (
    SELECT channel_desc, date_trunc('month', time_id)::DATE AS sale_month,
           sum(amount_sold)::DECIMAL(28, 2) AS total_sold
    FROM sales_facts JOIN sales_channels USING (channel_id)
    WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL
), bases AS (SELECT * FROM monthly WHERE total_sold > 0)
SELECT m.*,
       (sum(m.total_sold) OVER (
           PARTITION BY m.channel_desc, year(m.sale_month) ORDER BY m.sale_month
       ))::DECIMAL(28, 2) AS ytd_sold,
       (m.total_sold / last_month.total_sold - 1) * 100 AS mom_pct,
       (m.total_sold / last_year.total_sold - 1) * 100 AS yoy_pct
FROM monthly AS m
LEFT JOIN bases AS last_month ON m.channel_desc IS NOT DISTINCT FROM last_month.channel_desc
    AND m.sale_month = last_month.sale_month + INTERVAL 1 MONTH
LEFT JOIN bases AS last_year ON m.channel_desc IS NOT DISTINCT FROM last_year.channel_desc
    AND m.sale_month = last_year.sale_month + INTERVAL 12 MONTH
