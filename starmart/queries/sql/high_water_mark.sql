SELECT max(time_id) AS high_water, count(*) AS row_count FROM sales_facts
