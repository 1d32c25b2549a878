SELECT 'fct_orders' AS table_name, unnest([1, 2])::BIGINT AS load_no, n AS staged_rows,
       unnest([n, 0]) AS loaded_rows, unnest([0, n]) AS skipped_rows, n AS table_rows
FROM (SELECT count(*) AS n FROM ${parts/latest_orders})
