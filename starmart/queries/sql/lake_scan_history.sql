SELECT snapshot_date, count(*) AS row_count, count(DISTINCT cart_id) AS cart_count,
       sum(total)::DECIMAL(28, 2) AS revenue,
       snapshot_date = (SELECT max(snapshot_date) FROM shop_orders) AS is_latest
FROM shop_orders GROUP BY snapshot_date
