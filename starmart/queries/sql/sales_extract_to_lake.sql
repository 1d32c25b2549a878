SELECT 'sales' AS table_name, count(*) AS row_count,
       sum(amount_sold)::DECIMAL(28, 2) AS money_total, max(time_id) AS bookmark
FROM sales_facts
UNION ALL SELECT 'channels', count(*), NULL, NULL FROM sales_channels
UNION ALL SELECT 'times', count(*), NULL, NULL FROM sales_times
UNION ALL
SELECT 'products', count(*), sum(prod_list_price)::DECIMAL(28, 2), NULL FROM sales_products
UNION ALL
SELECT 'customers', count(*), sum(cust_credit_limit)::DECIMAL(28, 2), NULL FROM sales_customers
