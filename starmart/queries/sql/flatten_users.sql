SELECT store_id, snapshot_date, (r ->> 'id')::BIGINT AS user_id, r ->> 'firstName' AS first_name,
       r ->> 'lastName' AS last_name, (r ->> 'age')::BIGINT AS age, r ->> 'gender' AS gender,
       r ->> '$.address.city' AS city, r ->> '$.address.state' AS state,
       r ->> '$.address.country' AS country
FROM ${parts/records} WHERE endpoint = 'users' AND bad_fields = ''
