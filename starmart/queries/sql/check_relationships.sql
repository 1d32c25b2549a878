WITH lines AS ${parts/latest_orders}
SELECT 'product_id' AS column_name, cart_id, user_id, product_id, total
FROM lines ANTI JOIN ${parts/latest_products} USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT 'user_id', cart_id, user_id, product_id, total
FROM lines ANTI JOIN ${parts/latest_users} USING (user_id) WHERE user_id IS NOT NULL
