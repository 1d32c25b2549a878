WITH activity AS (
    SELECT cust_id, count(*) AS n, min(time_id) AS first_sale
    FROM sales_facts WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT cust_id, sales_customers.cust_id IS NULL AS is_inferred, cust_last_name, country_id,
       coalesce(n, 0) AS sale_rows, first_sale
FROM sales_customers FULL JOIN activity USING (cust_id)
