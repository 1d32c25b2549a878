SELECT prod_id, cust_id, time_id, channel_id, quantity_sold, amount_sold
FROM sales_facts JOIN sales_channels USING (channel_id) WHERE channel_desc = 'Web Shop'
