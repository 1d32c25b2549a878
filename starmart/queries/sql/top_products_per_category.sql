WITH totals AS (
    SELECT calendar_year, prod_category, prod_name, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
    FROM sales_facts JOIN sales_products USING (prod_id) JOIN sales_times USING (time_id)
    WHERE amount_sold IS NOT NULL GROUP BY ALL
)
SELECT *, dense_rank() OVER (
    PARTITION BY calendar_year, prod_category ORDER BY total_sold DESC
) AS product_rank
FROM totals QUALIFY product_rank <= 3
