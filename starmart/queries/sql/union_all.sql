SELECT 'sales' AS source_name, time_id::DATE AS day, quantity_sold AS units, amount_sold AS revenue
FROM sales_facts
UNION ALL
SELECT 'shop', order_date, quantity, discounted_total FROM ${parts/latest_orders}
