WITH pulls AS ${parts/pulls}
SELECT store_id, snapshot_date, replace(endpoint, 'carts', 'orders') AS table_name,
       status, row_count
FROM pulls
UNION ALL
SELECT DISTINCT store_id, snapshot_date, 'dates', 'landed', 366 FROM pulls
