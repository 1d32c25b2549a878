WITH lines AS (
    SELECT 'table' AS model_kind, category, total
    FROM (FROM shop_orders QUALIFY snapshot_date = min(snapshot_date) OVER ())
    JOIN (FROM shop_products QUALIFY snapshot_date = min(snapshot_date) OVER ()) USING (product_id)
    UNION ALL
    SELECT 'view', category, total
    FROM ${parts/latest_orders} JOIN ${parts/latest_products} USING (product_id)
)
SELECT model_kind, category, count(*) AS total_orders, sum(total)::DECIMAL(28, 2) AS total_revenue
FROM lines GROUP BY ALL
