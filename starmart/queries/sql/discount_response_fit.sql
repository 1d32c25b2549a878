WITH points AS (
    SELECT prod_category, quantity_sold AS y,
           100 * (1 - amount_sold / (quantity_sold * prod_list_price)) AS x
    FROM sales_facts JOIN sales_products USING (prod_id)
    WHERE quantity_sold > 0 AND amount_sold > 0 AND prod_list_price > 0
)
SELECT prod_category, count(*) AS sale_rows,
       CASE WHEN max(x) - min(x) >= 0.01 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) >= 0.01 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 0.01 AND max(y) > min(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY prod_category
