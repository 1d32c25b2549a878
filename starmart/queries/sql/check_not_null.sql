SELECT * FROM ${fct_orders} WHERE cart_id IS NULL
