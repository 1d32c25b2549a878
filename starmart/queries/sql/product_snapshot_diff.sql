WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM shop_products) QUALIFY earlier IS NOT NULL
), value_sets AS (
    SELECT snapshot_date, product_id,
           list_sort(list(DISTINCT product_name)) AS product_name,
           list_sort(list(DISTINCT category)) AS category,
           list_sort(list(DISTINCT price)) AS price, list_sort(list(DISTINCT brand)) AS brand,
           list_sort(list(DISTINCT rating)) AS rating, list_sort(list(DISTINCT stock)) AS stock
    FROM shop_products WHERE product_id IS NOT NULL GROUP BY snapshot_date, product_id
), compared AS (
    SELECT later AS snapshot_date, product_id,
           CASE WHEN a.snapshot_date IS NULL THEN 'added'
                WHEN b.snapshot_date IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',',
               CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
               CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
               CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
               CASE WHEN a.brand IS DISTINCT FROM b.brand THEN 'brand' END,
               CASE WHEN a.rating IS DISTINCT FROM b.rating THEN 'rating' END,
               CASE WHEN a.stock IS DISTINCT FROM b.stock THEN 'stock' END) END AS changed_columns
    FROM (SELECT * FROM value_sets JOIN steps ON snapshot_date = earlier) AS a
    FULL JOIN (SELECT * FROM value_sets JOIN steps ON snapshot_date = later) AS b
        USING (later, product_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
