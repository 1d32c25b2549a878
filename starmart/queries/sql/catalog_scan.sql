SELECT * FROM sales_customers
