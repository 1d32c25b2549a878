SELECT * FROM shop_users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY snapshot_date DESC, country DESC NULLS LAST, state DESC NULLS LAST,
             city DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
             age DESC NULLS LAST, gender DESC NULLS LAST
) = 1
