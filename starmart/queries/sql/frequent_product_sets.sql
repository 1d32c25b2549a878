WITH RECURSIVE contents AS ${parts/cart_contents},
held (cart_id, items, carts) AS (
    SELECT cart_id, [product_id], 0::BIGINT FROM contents
    UNION ALL
    SELECT cart_id, list_append(items, product_id),
           count(*) OVER (PARTITION BY items, product_id) AS together
    FROM held JOIN contents USING (cart_id)
    WHERE product_id > items[-1] AND len(items) < 4
    QUALIFY together >= 5
)
SELECT DISTINCT array_to_string(items, ',') AS product_ids, len(items) AS set_size, carts,
       carts / (SELECT count(DISTINCT cart_id) FROM contents) AS support
FROM held WHERE len(items) > 1
