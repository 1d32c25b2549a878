WITH cells AS (
    SELECT 'sales_facts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_facts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('sales_facts', 'sales_customers', 'sales_products')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       null_count = 0 AND top_count <= 1 AS is_key
FROM described
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
