WITH checked AS (
    SELECT * EXCLUDE (committed_at), concat_ws(',',
        CASE WHEN prod_id IS NULL THEN 'null_prod_id'
             WHEN prod_id NOT IN (SELECT prod_id FROM sales_products) THEN 'unknown_prod_id' END,
        CASE WHEN cust_id IS NULL THEN 'null_cust_id'
             WHEN cust_id NOT IN (SELECT cust_id FROM sales_customers) THEN 'unknown_cust_id' END,
        CASE WHEN time_id IS NULL THEN 'null_time_id'
             WHEN time_id NOT IN (SELECT time_id FROM sales_times) THEN 'unknown_time_id' END,
        CASE WHEN channel_id IS NULL THEN 'null_channel_id'
             WHEN channel_id NOT IN (SELECT channel_id FROM sales_channels)
             THEN 'unknown_channel_id' END,
        CASE WHEN quantity_sold IS NULL THEN 'null_quantity_sold' END,
        CASE WHEN amount_sold IS NULL THEN 'null_amount_sold' END) AS reasons
    FROM sales_facts
)
SELECT * FROM checked WHERE reasons <> ''
