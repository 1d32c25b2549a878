WITH countries AS (SELECT user_id, max(country) AS country FROM ${parts/latest_users} GROUP BY ALL)
SELECT country, quarter(order_date) AS quarter, count(DISTINCT cart_id) AS carts,
       sum(total)::DECIMAL(28, 2) AS gross_revenue,
       sum(discounted_total)::DECIMAL(28, 2) AS net_revenue, net_revenue / carts AS avg_cart_value,
       (1 - net_revenue / nullif(gross_revenue, 0)) * 100 AS weighted_discount_pct
FROM ${parts/latest_orders} LEFT JOIN countries USING (user_id)
WHERE year(order_date) = 2024 AND cart_id IS NOT NULL AND total IS NOT NULL
  AND discounted_total IS NOT NULL
GROUP BY country, quarter
