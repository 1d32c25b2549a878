SELECT * EXCLUDE (snapshot_date), snapshot_date AS last_seen,
       snapshot_date < (SELECT max(snapshot_date) FROM shop_orders) AS is_deleted
FROM shop_orders WHERE cart_id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cart_id)
