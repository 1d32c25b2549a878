SELECT CASE grouping(prod_category, prod_subcategory)
            WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'all' END AS product_level,
       grouping(calendar_year) = 1 AS all_years, prod_category, prod_subcategory, calendar_year,
       count(*) AS sale_rows, count(DISTINCT cust_id) AS buyers,
       sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts JOIN sales_products USING (prod_id) JOIN sales_times USING (time_id)
GROUP BY ROLLUP (prod_category, prod_subcategory), ROLLUP (calendar_year)
HAVING count(*) > 0
