WITH usable AS ${parts/usable_pages},
attempts AS (
    SELECT store_id, endpoint, snapshot_date, page_skip, count(*) AS n FROM api_pages GROUP BY ALL
), needed AS (
    SELECT store_id, endpoint, snapshot_date, coalesce(stated_total, 0) AS total,
           unnest(range(0, greatest(stated_total, 1), 100)) AS page_skip
    FROM (SELECT DISTINCT store_id, endpoint, snapshot_date FROM api_pages)
    LEFT JOIN (SELECT * FROM usable WHERE page_skip = 0) USING (store_id, endpoint, snapshot_date)
)
SELECT store_id, endpoint, snapshot_date, page_skip, coalesce(n, 0) AS attempts,
       len(records) AS record_count,
       CASE WHEN n IS NULL THEN 'missing' WHEN records IS NULL THEN 'failed'
            WHEN len(records) < least(100, total - page_skip) THEN 'short' ELSE 'ok' END AS outcome
FROM needed
LEFT JOIN attempts USING (store_id, endpoint, snapshot_date, page_skip)
LEFT JOIN usable USING (store_id, endpoint, snapshot_date, page_skip)
