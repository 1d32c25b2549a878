SELECT 'dim_products' AS model, count(*) AS row_count FROM ${dim_products}
UNION ALL SELECT 'dim_users', count(*) FROM ${dim_users}
UNION ALL SELECT 'dim_dates', 366
UNION ALL SELECT 'fct_orders', count(*) FROM ${fct_orders}
UNION ALL SELECT 'mart_revenue_by_category', count(*) FROM ${revenue_by_category}
