WITH RECURSIVE contents AS ${parts/cart_contents},
links AS MATERIALIZED (
    SELECT a.product_id AS a, b.product_id AS b,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM contents AS a JOIN contents AS b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS MATERIALIZED (
    SELECT a AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY a
), scores (iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, b, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_id = a WHERE iteration < 20 GROUP BY iteration, b, n
)
SELECT product_id, neighbours, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
