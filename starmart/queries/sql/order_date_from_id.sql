SELECT store_id, snapshot_date, (r ->> 'id')::BIGINT AS cart_id,
       CASE WHEN cart_id BETWEEN DATE '0001-01-01' - DATE '2023-12-31'
                             AND DATE '9999-12-31' - DATE '2023-12-31'
            THEN DATE '2023-12-31' + cart_id::INTEGER END AS order_date
FROM ${parts/records} WHERE endpoint = 'carts' AND bad_fields = ''
