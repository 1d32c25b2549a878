WITH objects AS (
    SELECT endpoint, snapshot_date, r, count(*) OVER (PARTITION BY endpoint, snapshot_date) AS n
    FROM ${parts/records} WHERE json_type(r) = 'OBJECT'
), counted AS (
    SELECT endpoint, snapshot_date, field_name, count(*) AS present_count,
           count(*) FILTER (json_type(r -> field_name) = 'NULL') AS null_count,
           any_value(n) - count(*) AS absent_count
    FROM (SELECT *, unnest(json_keys(r)) AS field_name FROM objects) GROUP BY ALL
)
SELECT *,
       list_contains(CASE endpoint
           WHEN 'products' THEN ['id', 'title', 'category', 'price', 'brand', 'rating', 'stock']
           WHEN 'users' THEN ['id', 'firstName', 'lastName', 'age', 'gender', 'address']
           ELSE ['id', 'userId', 'products'] END, field_name) AS is_declared,
       snapshot_date > min(snapshot_date) OVER (PARTITION BY endpoint)
           AND snapshot_date = min(snapshot_date) OVER (PARTITION BY endpoint, field_name) AS is_new
FROM counted
