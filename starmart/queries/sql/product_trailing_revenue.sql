WITH daily AS (
    SELECT prod_id, time_id::DATE AS sale_date, sum(amount_sold)::DECIMAL(28, 2) AS day_sold
    FROM sales_facts WHERE prod_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(day_sold) OVER (
           PARTITION BY prod_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING
       ))::DECIMAL(28, 2) AS trailing_sold,
       (sum(day_sold) OVER timeline)::DECIMAL(28, 2) AS running_sold,
       sale_date - lag(sale_date) OVER timeline AS days_since_previous
FROM daily WINDOW timeline AS (PARTITION BY prod_id ORDER BY sale_date)
