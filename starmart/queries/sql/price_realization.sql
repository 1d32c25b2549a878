SELECT prod_id, count(*) AS sale_rows, median(amount_sold / quantity_sold) AS median_unit_price,
       CASE WHEN prod_list_price > 0
            THEN sum(amount_sold) / sum(quantity_sold * prod_list_price) END AS realization,
       count(*) FILTER (amount_sold < quantity_sold * prod_min_price) AS below_min_rows
FROM sales_facts JOIN sales_products USING (prod_id)
WHERE quantity_sold > 0 AND amount_sold IS NOT NULL
GROUP BY prod_id, prod_list_price
