WITH filled AS (
    UNPIVOT (
        SELECT 'sales_channels' AS name, count(*) AS row_count, count(COLUMNS(*))
        FROM sales_channels
        UNION ALL BY NAME
        SELECT 'sales_products' AS name, count(*) AS row_count, count(COLUMNS(*))
        FROM sales_products
        UNION ALL BY NAME
        SELECT 'sales_customers' AS name, count(*) AS row_count, count(COLUMNS(*))
        FROM sales_customers
        UNION ALL BY NAME
        SELECT 'sales_times' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM sales_times
        UNION ALL BY NAME
        SELECT 'sales_facts' AS name, count(*) AS row_count, count(COLUMNS(*)) FROM sales_facts
    ) ON COLUMNS(* EXCLUDE (name, row_count, committed_at)) INTO NAME column_name VALUE n
)
SELECT replace(replace(name, 'sales_', 'stg_'), 'facts', 'sales') AS view_name, filled.column_name,
       ordinal_position::BIGINT AS ordinal, row_count, row_count - n AS null_count
FROM filled JOIN information_schema.columns AS described
    ON name = described.table_name AND filled.column_name = described.column_name
