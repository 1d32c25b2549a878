WITH checks (committed_at, column_name, is_null, is_known) AS (
    SELECT committed_at, 'prod_id', prod_id IS NULL, prod_id IN (SELECT prod_id FROM sales_products)
    FROM sales_facts
    UNION ALL
    SELECT committed_at, 'cust_id', cust_id IS NULL,
           cust_id IN (SELECT cust_id FROM sales_customers)
    FROM sales_facts
    UNION ALL
    SELECT committed_at, 'time_id', time_id IS NULL, time_id IN (SELECT time_id FROM sales_times)
    FROM sales_facts
    UNION ALL
    SELECT committed_at, 'channel_id', channel_id IS NULL,
           channel_id IN (SELECT channel_id FROM sales_channels)
    FROM sales_facts
)
SELECT committed_at::DATE AS commit_date, column_name, count(*) AS checked_rows,
       count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND NOT is_known) AS unknown_rows,
       (null_rows + unknown_rows) * 50 > checked_rows AS alert
FROM checks GROUP BY commit_date, column_name
