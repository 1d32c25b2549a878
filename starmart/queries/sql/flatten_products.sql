SELECT store_id, snapshot_date, (r ->> 'id')::BIGINT AS product_id, r ->> 'title' AS product_name,
       r ->> 'category' AS category, (r ->> 'price')::DECIMAL(18, 2) AS price,
       r ->> 'brand' AS brand, (r ->> 'rating')::DOUBLE AS rating, (r ->> 'stock')::BIGINT AS stock
FROM ${parts/records} WHERE endpoint = 'products' AND bad_fields = ''
