WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS carts FROM ${parts/cart_contents}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts,
       count(*) / a.carts AS confidence_ab, count(*) / b.carts AS confidence_ba,
       (SELECT count(DISTINCT cart_id) FROM contents) * count(*) / (a.carts * b.carts) AS lift
FROM contents AS a JOIN contents AS b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.carts, b.carts HAVING count(*) >= 3
