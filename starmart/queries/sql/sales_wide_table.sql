SELECT prod_id, cust_id, time_id, channel_id, quantity_sold, amount_sold,
       channel_desc, prod_name, prod_category, calendar_year, cust_city, country_id
FROM sales_facts
JOIN sales_channels USING (channel_id)
JOIN sales_products USING (prod_id)
JOIN sales_times USING (time_id)
LEFT JOIN sales_customers USING (cust_id)
