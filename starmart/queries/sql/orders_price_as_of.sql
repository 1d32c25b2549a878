SELECT cart_id, product_id, order_date, price, catalog_date, catalog_price,
       (price::DECIMAL(28, 2) - catalog_price)::DECIMAL(28, 2) AS price_gap
FROM ${parts/latest_orders} AS line
LEFT JOIN LATERAL (
    SELECT known.snapshot_date AS catalog_date, known.price AS catalog_price
    FROM shop_products AS known
    WHERE known.product_id = line.product_id AND known.price IS NOT NULL
      AND known.snapshot_date <= line.order_date
    ORDER BY ALL DESC LIMIT 1
) ON true
