WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS page
    FROM api_pages WHERE http_status = 200
)
SELECT store_id, endpoint, snapshot_date, page_skip, response_id,
       try_cast(page ->> 'total' AS BIGINT) AS stated_total,
       json_extract(page -> endpoint, '$[*]') AS records
FROM parsed
WHERE json_type(page -> endpoint) = 'ARRAY'
QUALIFY response_id = max(response_id) OVER (
    PARTITION BY store_id, endpoint, snapshot_date, page_skip
)
