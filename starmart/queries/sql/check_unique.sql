SELECT 'dim_products' AS model, snapshot_date, product_id AS key_value, count(*) AS occurrences,
       count(DISTINCT shop_products) AS versions
FROM shop_products GROUP BY snapshot_date, product_id HAVING count(product_id) > 1
UNION ALL
SELECT 'dim_users', snapshot_date, user_id, count(*), count(DISTINCT shop_users)
FROM shop_users GROUP BY snapshot_date, user_id HAVING count(user_id) > 1
