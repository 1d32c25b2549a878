WITH counts (name, row_count) AS (
    SELECT 'sales_channels', count(*) FROM sales_channels
    UNION ALL SELECT 'sales_products', count(*) FROM sales_products
    UNION ALL SELECT 'sales_customers', count(*) FROM sales_customers
    UNION ALL SELECT 'sales_times', count(*) FROM sales_times
    UNION ALL SELECT 'sales_facts', count(*) FROM sales_facts
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'shop_users', count(*) FROM shop_users
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
)
SELECT split_part(name, '_', 1) AS source_name, split_part(name, '_', 2) AS table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       row_count
FROM counts JOIN information_schema.columns AS described ON name = described.table_name
