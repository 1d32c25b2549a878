SELECT 'before' AS first_load, false AS has_rows
UNION ALL SELECT 'after', EXISTS (FROM sales_facts)
