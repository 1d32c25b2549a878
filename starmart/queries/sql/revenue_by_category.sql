SELECT category, count(*) AS total_orders, sum(total)::DECIMAL(28, 2) AS total_revenue,
       avg((1 - discounted_total / nullif(total, 0)) * 100) AS avg_discount_pct
FROM ${parts/latest_orders} JOIN ${parts/latest_products} USING (product_id)
GROUP BY category
