SELECT CASE WHEN table_name = 'sales' THEN 'fct_' ELSE 'dim_' END || table_name AS table_name,
       'loaded' AS status, row_count AS table_rows, NULL::VARCHAR AS message
FROM ${sales_extract_to_lake}
