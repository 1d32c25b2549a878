WITH sides AS (
    SELECT true AS in_source, * FROM ${parts/latest_orders}
    UNION ALL
    SELECT false, * EXCLUDE (snapshot_date) FROM ${orders_load_restart}
)
SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS source_count,
       count(*) FILTER (NOT in_source) AS warehouse_count
FROM sides GROUP BY ALL HAVING source_count <> warehouse_count
