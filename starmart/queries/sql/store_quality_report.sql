WITH newest AS (
    SELECT store_id, endpoint, max(snapshot_date) AS snapshot_date
    FROM ${parts/pulls} WHERE status = 'landed' GROUP BY ALL
), members AS (
    SELECT store_id, 'dim_' || endpoint AS model, rtrim(endpoint, 's') || '_id' AS column_name,
           (r ->> 'id')::BIGINT AS id, count(*) AS copies
    FROM ${parts/records} JOIN newest USING (store_id, endpoint, snapshot_date)
    WHERE endpoint <> 'carts' GROUP BY ALL
), used AS (
    SELECT store_id, unnest(['product_id', 'user_id']) AS column_name,
           unnest([product_id, user_id]) AS id
    FROM ${explode_cart_lines} JOIN newest USING (store_id, snapshot_date) WHERE endpoint = 'carts'
)
SELECT store_id, model, column_name, 'unique' AS rule, count(*) AS failures
FROM members WHERE copies > 1 GROUP BY ALL
UNION ALL
SELECT store_id, 'fct_orders', column_name, 'relationships', count(*)
FROM used ANTI JOIN members USING (store_id, column_name, id) GROUP BY ALL
