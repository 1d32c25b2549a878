SELECT prod_name, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts JOIN sales_products USING (prod_id) GROUP BY prod_name
