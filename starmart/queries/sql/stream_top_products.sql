WITH windowed AS (
    SELECT date_trunc('week', time_id)::DATE - unnest([0, 7, 14, 21]) AS window_start,
           prod_name, amount_sold
    FROM sales_facts JOIN sales_products USING (prod_id)
    WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL
)
SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY sum(amount_sold) DESC, prod_name NULLS LAST
       ) AS place,
       prod_name, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM windowed GROUP BY window_start, prod_name QUALIFY place <= 10
