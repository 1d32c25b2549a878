WITH newest AS (
    SELECT store_id, endpoint, max(snapshot_date) AS snapshot_date
    FROM ${parts/pulls} WHERE status = 'landed' GROUP BY ALL
), lines AS (
    SELECT * FROM ${explode_cart_lines} JOIN newest USING (store_id, snapshot_date)
    WHERE endpoint = 'carts'
), products AS (
    SELECT * FROM ${flatten_products} JOIN newest USING (store_id, snapshot_date)
    WHERE endpoint = 'products'
)
SELECT store_id, category, count(*) AS total_orders, sum(total)::DECIMAL(28, 2) AS total_revenue,
       avg((1 - discounted_total / nullif(total, 0)) * 100) AS avg_discount_pct
FROM lines JOIN products USING (store_id, product_id) GROUP BY ALL
