SELECT * EXCLUDE (committed_at) FROM sales_facts WHERE committed_at >= '2024-01-01'
