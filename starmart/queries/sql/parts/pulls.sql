WITH pulls AS (
    SELECT DISTINCT store_id, endpoint, snapshot_date FROM api_pages
    WHERE endpoint IN ('products', 'users', 'carts')
), stated AS (
    SELECT store_id, endpoint, snapshot_date, max(stated_total) = sum(len(records)) AS is_complete
    FROM ${parts/usable_pages} GROUP BY ALL
), decoded AS (
    SELECT store_id, endpoint, snapshot_date, bool_or(bad_fields <> '') AS is_invalid,
           sum(CASE WHEN endpoint = 'carts' THEN json_array_length(r, '$.products') ELSE 1 END) AS n
    FROM ${parts/records} GROUP BY ALL
)
SELECT store_id, endpoint, snapshot_date,
       CASE WHEN is_complete IS NOT TRUE THEN 'incomplete' WHEN is_invalid THEN 'invalid'
            WHEN n > 0 THEN 'landed' ELSE 'empty' END AS status,
       CASE WHEN status = 'landed' THEN n ELSE 0 END::BIGINT AS row_count
FROM pulls
LEFT JOIN stated USING (store_id, endpoint, snapshot_date)
LEFT JOIN decoded USING (store_id, endpoint, snapshot_date)
