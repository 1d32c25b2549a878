WITH target AS (
    SELECT count(*) > 0 AS target_has_rows, max(time_id) AS high_water
    FROM sales_facts WHERE committed_at < '2024-07-01'
), fates AS (
    SELECT CASE WHEN NOT (SELECT target_has_rows FROM target) THEN 'pending'
                WHEN time_id > (SELECT high_water FROM target) THEN 'pending'
                WHEN time_id = (SELECT high_water FROM target) THEN 'equal'
                WHEN time_id < (SELECT high_water FROM target) THEN 'earlier'
                ELSE 'undated' END AS fate
    FROM sales_facts WHERE committed_at >= '2024-07-01'
)
SELECT *, (SELECT count(*) FROM fates WHERE fate = 'pending') AS pending_rows,
       (SELECT count(*) FROM fates WHERE fate = 'equal') AS equal_rows,
       (SELECT count(*) FROM fates WHERE fate = 'earlier') AS earlier_rows,
       (SELECT count(*) FROM fates WHERE fate = 'undated') AS undated_rows
FROM target
