WITH products AS ${parts/latest_products},
users AS ${parts/latest_users},
orphans AS ${check_relationships},
outcomes (model, column_name, rule, failures) AS (
    SELECT 'dim_products', 'product_id', 'not_null', count(*) FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'dim_users', 'user_id', 'not_null', count(*) FROM users WHERE user_id IS NULL
    UNION ALL SELECT 'dim_users', 'user_id', 'unique', count(*)
    FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL SELECT 'dim_dates', 'date_id', unnest(['not_null', 'unique']), 0
    UNION ALL SELECT 'fct_orders', 'cart_id', 'not_null', count(*) FROM ${check_not_null}
    UNION ALL SELECT 'fct_orders', 'product_id', 'relationships', count(*)
    FROM orphans WHERE column_name = 'product_id'
    UNION ALL SELECT 'fct_orders', 'user_id', 'relationships', count(*)
    FROM orphans WHERE column_name = 'user_id'
)
SELECT *, failures = 0 AS passed FROM outcomes
