SELECT prod_id, cust_id, time_id, channel_id, quantity_sold, amount_sold, calendar_year
FROM sales_facts JOIN sales_times USING (time_id)
