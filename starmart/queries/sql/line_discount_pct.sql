SELECT *, (1 - discounted_total / nullif(total, 0)) * 100 AS discount_pct FROM shop_orders
