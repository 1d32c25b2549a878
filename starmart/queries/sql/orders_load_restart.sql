WITH oldest AS (
    SELECT * FROM shop_orders WHERE snapshot_date = (SELECT min(snapshot_date) FROM shop_orders)
)
SELECT * FROM oldest
UNION ALL
SELECT * FROM shop_orders AS line
WHERE (SELECT max(order_date) FROM oldest) IS NOT NULL
  AND order_date > (
      SELECT max(order_date) FROM shop_orders WHERE snapshot_date < line.snapshot_date
  )
