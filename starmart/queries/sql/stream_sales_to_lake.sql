SELECT *, time_id::DATE AS sale_date,
       (committed_at > time_id + INTERVAL 48 HOURS) IS TRUE AS is_late
FROM sales_facts
