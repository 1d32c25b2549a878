WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY cust_id))::DATE AS cohort_month
    FROM ${parts/purchases}
), sizes AS (SELECT cohort_month, count(DISTINCT cust_id) AS size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day) AS months_since,
       count(DISTINCT cust_id) AS active_customers, sum(amount_sold)::DECIMAL(28, 2) AS total_sold,
       count(DISTINCT cust_id) / any_value(size) AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY ALL
