SELECT table_name, row_count FROM ${sales_extract_to_lake} WHERE table_name <> 'sales'
UNION ALL
SELECT 'sales', row_count FROM ${sales_incremental_extract} WHERE run_no = 3
