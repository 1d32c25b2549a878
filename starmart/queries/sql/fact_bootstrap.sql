SELECT * EXCLUDE (committed_at) FROM sales_facts
