SELECT response_id, record_index, try_cast(r ->> 'id' AS BIGINT) AS id, r ->> 'title' AS title,
       r ->> 'category' AS category, try_cast(r ->> 'price' AS DECIMAL(18, 2)) AS price,
       r ->> 'brand' AS brand, try_cast(r ->> 'rating' AS DOUBLE) AS rating,
       try_cast(r ->> 'stock' AS BIGINT) AS stock
FROM ${parts/records} WHERE endpoint = 'products'
