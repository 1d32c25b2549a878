SELECT prod_id, cust_id, time_id, channel_id, quantity_sold, amount_sold, prod_name, prod_category
FROM sales_facts JOIN sales_products USING (prod_id)
