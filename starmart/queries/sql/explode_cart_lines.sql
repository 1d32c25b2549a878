WITH items AS (
    SELECT store_id, snapshot_date, (r ->> 'id')::BIGINT AS cart_id,
           (r ->> 'userId')::BIGINT AS user_id, unnest(json_extract(r, '$.products[*]')) AS item
    FROM ${parts/records} WHERE endpoint = 'carts' AND bad_fields = ''
)
SELECT store_id, snapshot_date, cart_id, user_id, (item ->> 'id')::BIGINT AS product_id,
       CASE WHEN cart_id BETWEEN DATE '0001-01-01' - DATE '2023-12-31'
                             AND DATE '9999-12-31' - DATE '2023-12-31'
            THEN DATE '2023-12-31' + cart_id::INTEGER END AS order_date,
       (item ->> 'quantity')::BIGINT AS quantity, (item ->> 'price')::DECIMAL(18, 2) AS price,
       (item ->> 'total')::DECIMAL(18, 2) AS total,
       (item ->> 'discountedTotal')::DECIMAL(18, 2) AS discounted_total
FROM items
