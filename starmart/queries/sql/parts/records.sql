WITH entries AS (
    SELECT * EXCLUDE (records), unnest(records) AS r, unnest(range(len(records))) AS record_index
    FROM ${parts/usable_pages} WHERE endpoint IN ('products', 'users', 'carts')
)
SELECT *, concat_ws(',',
    CASE WHEN try_cast(r ->> 'id' AS BIGINT) IS NULL THEN 'id' END,
    nullif(CASE endpoint
        WHEN 'products' THEN concat_ws(',',
            CASE WHEN (r ->> 'title') IS NULL THEN 'title' END,
            CASE WHEN (r ->> 'category') IS NULL THEN 'category' END,
            CASE WHEN try_cast(r ->> 'price' AS DECIMAL(18, 2)) IS NULL THEN 'price' END,
            CASE WHEN try_cast(r ->> 'rating' AS DOUBLE) IS NULL THEN 'rating' END,
            CASE WHEN try_cast(r ->> 'stock' AS BIGINT) IS NULL THEN 'stock' END)
        WHEN 'users' THEN concat_ws(',',
            CASE WHEN (r ->> 'firstName') IS NULL THEN 'firstName' END,
            CASE WHEN (r ->> 'lastName') IS NULL THEN 'lastName' END,
            CASE WHEN try_cast(r ->> 'age' AS BIGINT) IS NULL THEN 'age' END,
            CASE WHEN (r ->> 'gender') IS NULL THEN 'gender' END,
            CASE WHEN (r ->> '$.address.city') IS NULL OR (r ->> '$.address.state') IS NULL
                   OR (r ->> '$.address.country') IS NULL THEN 'address' END)
        ELSE concat_ws(',',
            CASE WHEN try_cast(r ->> 'userId' AS BIGINT) IS NULL THEN 'userId' END,
            CASE WHEN json_type(r -> 'products') IS DISTINCT FROM 'ARRAY' OR len([
                item FOR item IN json_extract(r, '$.products[*]')
                IF try_cast(item ->> 'id' AS BIGINT) IS NULL
                OR try_cast(item ->> 'quantity' AS BIGINT) IS NULL
                OR try_cast(item ->> 'price' AS DECIMAL(18, 2)) IS NULL
                OR try_cast(item ->> 'total' AS DECIMAL(18, 2)) IS NULL
                OR try_cast(item ->> 'discountedTotal' AS DECIMAL(18, 2)) IS NULL
            ]) > 0 THEN 'products' END)
    END, '')) AS bad_fields
FROM entries
