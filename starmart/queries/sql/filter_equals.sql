SELECT sales_facts.* FROM sales_facts JOIN sales_channels USING (channel_id)
WHERE channel_class = 'Online'
