SELECT * FROM sales_products
