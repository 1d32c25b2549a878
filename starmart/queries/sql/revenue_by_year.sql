SELECT calendar_year, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
FROM sales_facts JOIN sales_times USING (time_id)
GROUP BY calendar_year ORDER BY calendar_year NULLS LAST
