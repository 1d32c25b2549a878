SELECT country_id, cust_gender, (floor(cust_year_of_birth / 10) * 10)::BIGINT AS birth_decade,
       cust_income_level, count(DISTINCT c.cust_id) AS customers,
       count(DISTINCT s.cust_id) AS buyers, count(s.cust_id) AS sale_rows,
       coalesce(sum(amount_sold), 0)::DECIMAL(28, 2) AS total_sold
FROM sales_customers AS c LEFT JOIN sales_facts AS s ON c.cust_id = s.cust_id
GROUP BY ALL
