SELECT snapshot_date, category, count(*) AS total_orders,
       sum(total)::DECIMAL(28, 2) AS total_revenue,
       avg((1 - discounted_total / nullif(total, 0)) * 100) AS avg_discount_pct
FROM shop_orders JOIN shop_products USING (snapshot_date, product_id) GROUP BY ALL
