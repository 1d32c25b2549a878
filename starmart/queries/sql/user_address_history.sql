WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
    FROM (SELECT DISTINCT snapshot_date FROM shop_users)
), addresses AS (
    SELECT * FROM shop_users JOIN dates USING (snapshot_date) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, snapshot_date
        ORDER BY country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT user_id, city, state, country, run, min(snapshot_date) AS valid_from, max(n) AS last_n
    FROM (
        SELECT *,
               n - row_number() OVER (PARTITION BY user_id, city, state, country ORDER BY n) AS run
        FROM addresses
    ) GROUP BY ALL
)
SELECT user_id, valid_from, snapshot_date AS valid_to,
       row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS version_no,
       snapshot_date IS NULL AS is_current, city, state, country
FROM runs LEFT JOIN dates ON n = last_n + 1
