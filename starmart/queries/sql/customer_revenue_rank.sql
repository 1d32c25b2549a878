WITH totals AS (
    SELECT cust_id, sum(amount_sold)::DECIMAL(28, 2) AS total_sold
    FROM sales_facts WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING total_sold > 0
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY total_sold DESC) AS revenue_rank,
           sum(total_sold) OVER (ORDER BY total_sold DESC) AS so_far,
           sum(total_sold) OVER (PARTITION BY total_sold) AS tied,
           sum(total_sold) OVER () AS overall
    FROM totals
)
SELECT cust_id, total_sold, revenue_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - tied) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - tied) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
