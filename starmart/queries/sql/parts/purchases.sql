SELECT *, time_id::DATE AS day FROM sales_facts
WHERE cust_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold > 0
