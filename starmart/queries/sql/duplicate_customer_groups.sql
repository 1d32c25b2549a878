WITH RECURSIVE people AS (
    SELECT cust_id, nullif(lower(trim(cust_first_name, ' ')), '') AS first_name,
           nullif(lower(trim(cust_last_name, ' ')), '') AS last_name, cust_year_of_birth AS born,
           nullif(lower(trim(cust_city, ' ')), '') AS city
    FROM sales_customers
), links AS (
    SELECT a.cust_id AS a, b.cust_id AS b
    FROM people AS a JOIN people AS b USING (first_name, last_name)
    WHERE a.born = b.born OR a.city = b.city
), reached (cust_id, other) AS (
    SELECT cust_id, cust_id FROM people
    UNION
    SELECT cust_id, b FROM reached JOIN links ON other = a
)
SELECT cust_id, min(other) AS master_id, count(*) AS group_size FROM reached GROUP BY cust_id
