SELECT * EXCLUDE (snapshot_date) FROM shop_users
WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_users)
