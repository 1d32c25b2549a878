WITH found AS (
    SELECT unnest(string_split(reasons, ',')) AS reason FROM ${sales_quarantine_load}
), rules (column_name, rule, prefix) AS (
    SELECT unnest(['prod_id', 'cust_id', 'time_id', 'channel_id', 'quantity_sold', 'amount_sold']),
           'not_null', 'null_'
    UNION ALL
    SELECT unnest(['prod_id', 'cust_id', 'time_id', 'channel_id']), 'relationships', 'unknown_'
)
SELECT 'fct_sales' AS model, column_name, rule, count(reason) AS failures, failures = 0 AS passed
FROM rules LEFT JOIN found ON reason = prefix || column_name GROUP BY column_name, rule
