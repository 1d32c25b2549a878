SELECT * EXCLUDE (snapshot_date) FROM shop_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_products)
