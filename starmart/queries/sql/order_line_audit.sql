SELECT cart_id, product_id, total, discounted_total,
       (1 - discounted_total / nullif(total, 0)) * 100 AS discount_pct,
       CASE WHEN quantity IS NULL OR price IS NULL OR total IS NULL OR discounted_total IS NULL
            THEN 'incomplete'
            WHEN total <> price * quantity THEN 'total_mismatch'
            WHEN total = 0 THEN 'zero_total'
            WHEN sign(discounted_total) = -sign(total) OR abs(discounted_total) > abs(total)
            THEN 'discount_out_of_range'
            ELSE 'ok' END AS finding
FROM ${parts/latest_orders}
