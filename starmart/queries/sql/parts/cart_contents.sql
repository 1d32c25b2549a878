SELECT DISTINCT cart_id, product_id FROM ${parts/latest_orders}
WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
