WITH required (endpoint, parent, name, kind) AS (
    VALUES ('products', '', 'id', 'number'), ('products', '', 'title', 'text'),
           ('products', '', 'category', 'text'), ('products', '', 'price', 'number'),
           ('products', '', 'rating', 'number'), ('products', '', 'stock', 'number'),
           ('users', '', 'id', 'number'), ('users', '', 'firstName', 'text'),
           ('users', '', 'lastName', 'text'), ('users', '', 'age', 'number'),
           ('users', '', 'gender', 'text'), ('users', '', 'address', 'OBJECT'),
           ('users', 'address.', 'city', 'text'), ('users', 'address.', 'state', 'text'),
           ('users', 'address.', 'country', 'text'),
           ('carts', '', 'id', 'number'), ('carts', '', 'userId', 'number'),
           ('carts', '', 'products', 'ARRAY'), ('carts', 'products.', 'id', 'number'),
           ('carts', 'products.', 'quantity', 'number'), ('carts', 'products.', 'price', 'number'),
           ('carts', 'products.', 'total', 'number'),
           ('carts', 'products.', 'discountedTotal', 'number')
), entries AS (FROM ${parts/records} WHERE bad_fields <> ''),
holders AS (
    SELECT *, '' AS parent, r AS holder FROM entries
    UNION ALL
    SELECT *, 'address.', r -> 'address' FROM entries WHERE json_type(r, '$.address') = 'OBJECT'
    UNION ALL
    SELECT *, 'products.', unnest(json_extract(r, '$.products[*]')) FROM entries
), faults AS (
    SELECT *, parent || name AS field_name, json_type(holder, '$.' || name) AS sent, CASE
        WHEN sent IS NULL THEN 'absent'
        WHEN sent = 'NULL' THEN 'null_value'
        WHEN CASE kind WHEN 'text' THEN sent IN ('OBJECT', 'ARRAY')
                       WHEN 'number' THEN try_cast(holder ->> name AS DOUBLE) IS NULL
                       ELSE sent <> kind END THEN 'unreadable' END AS reason
    FROM holders JOIN required USING (endpoint, parent)
), pulls AS (
    SELECT store_id, endpoint, snapshot_date,
           coalesce(sum(len(records)), 0)::BIGINT AS record_count, max(stated_total) AS stated_total
    FROM (SELECT DISTINCT store_id, endpoint, snapshot_date FROM api_pages)
    LEFT JOIN ${parts/usable_pages} USING (store_id, endpoint, snapshot_date)
    WHERE endpoint IN ('products', 'users', 'carts') GROUP BY ALL
)
SELECT store_id, endpoint, snapshot_date, reason, field_name,
       count(DISTINCT (response_id, record_index)) AS bad_records, record_count, pulls.stated_total
FROM faults JOIN pulls USING (store_id, endpoint, snapshot_date)
WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT store_id, endpoint, snapshot_date, 'incomplete', NULL, NULL, record_count, stated_total
FROM pulls WHERE stated_total IS DISTINCT FROM record_count
