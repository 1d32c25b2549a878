SELECT product_id, product_name, category, brand, price, rating, stock,
       min(snapshot_date) OVER (PARTITION BY product_id) AS first_seen, snapshot_date AS last_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM shop_products) AS is_active
FROM shop_products WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY snapshot_date DESC, price DESC NULLS LAST, stock DESC NULLS LAST,
             rating DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
             brand DESC NULLS LAST
) = 1
