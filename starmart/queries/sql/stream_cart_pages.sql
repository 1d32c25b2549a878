WITH carts AS (
    SELECT response_id, bad_fields = '' AS is_valid,
           CASE WHEN is_valid THEN (r ->> '$.products[*].total')::DECIMAL(18, 2)[] END AS totals
    FROM ${parts/records} WHERE endpoint = 'carts'
)
SELECT store_id, snapshot_date, page_skip, response_id, count(*) FILTER (is_valid) AS valid_carts,
       count(*) FILTER (NOT is_valid) AS invalid_carts,
       coalesce(sum(len(totals)), 0)::BIGINT AS line_count,
       coalesce(sum(list_sum(totals)), 0)::DECIMAL(28, 2) AS revenue
FROM ${parts/usable_pages} LEFT JOIN carts USING (response_id)
WHERE endpoint = 'carts' GROUP BY ALL
