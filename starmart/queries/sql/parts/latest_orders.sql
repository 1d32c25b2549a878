SELECT * EXCLUDE (snapshot_date) FROM shop_orders
WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_orders)
