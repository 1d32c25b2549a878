SELECT cust_id, max(max(day)) OVER () - max(day) AS recency_days,
       count(DISTINCT day) AS purchase_days, sum(amount_sold)::DECIMAL(28, 2) AS spend
FROM ${parts/purchases} GROUP BY cust_id
