SELECT *, dense_rank() OVER (ORDER BY total_sold DESC NULLS LAST) AS channel_rank
FROM ${revenue_by_channel} ORDER BY channel_rank
