WITH days AS (
    SELECT cust_id, time_id::DATE AS day, count(*) AS n, sum(amount_sold) AS sold,
           day - lag(day) OVER (PARTITION BY cust_id ORDER BY day) > 30 AS starts_spell
    FROM sales_facts WHERE cust_id IS NOT NULL AND time_id IS NOT NULL GROUP BY cust_id, day
), numbered AS (
    SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY cust_id ORDER BY day) AS spell
    FROM days
)
SELECT cust_id, min(day) AS first_day, max(day) AS last_day, sum(n)::BIGINT AS sale_rows,
       sum(sold)::DECIMAL(28, 2) AS total_sold
FROM numbered GROUP BY cust_id, spell
