SELECT date_trunc('month', time_id)::DATE AS sale_month, count(*) AS row_count,
       sum(amount_sold)::DECIMAL(28, 2) AS amount_total,
       count(DISTINCT date_trunc('month', committed_at)) AS delta_count
FROM sales_facts GROUP BY ALL
