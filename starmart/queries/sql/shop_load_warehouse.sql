WITH sizes (table_name, snapshot_date, n) AS (
    SELECT 'dim_products', snapshot_date, count(*) FROM shop_products GROUP BY snapshot_date
    UNION ALL SELECT 'dim_users', snapshot_date, count(*) FROM shop_users GROUP BY snapshot_date
    UNION ALL SELECT 'fct_orders', snapshot_date, count(*) FROM shop_orders GROUP BY snapshot_date
), loads AS (
    SELECT DISTINCT snapshot_date AS load_date,
           unnest(['dim_products', 'dim_users', 'dim_dates', 'fct_orders']) AS table_name
    FROM sizes
), staged AS (
    SELECT *, CASE WHEN table_name = 'dim_dates' THEN 366 ELSE coalesce((
        SELECT arg_max(n, snapshot_date) FROM sizes
        WHERE sizes.table_name = loads.table_name AND snapshot_date <= load_date
    ), 0) END AS staged_rows
    FROM loads
), fact AS ${orders_load_restart}
SELECT *,
       CASE WHEN table_name <> 'fct_orders' THEN staged_rows
            ELSE (SELECT count(*) FROM fact WHERE snapshot_date = load_date) END AS loaded_rows,
       CASE WHEN table_name <> 'fct_orders' THEN staged_rows
            ELSE (SELECT count(*) FROM fact WHERE snapshot_date <= load_date) END AS table_rows
FROM staged
