SELECT channel_desc, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts JOIN sales_channels USING (channel_id)
GROUP BY channel_desc ORDER BY total_sold DESC NULLS LAST
