SELECT time_id::DATE AS sale_date, channel_desc, count(*) AS sale_rows,
       sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts JOIN sales_channels USING (channel_id) WHERE time_id IS NOT NULL GROUP BY ALL
