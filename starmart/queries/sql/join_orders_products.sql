SELECT lines.*, category FROM ${fct_orders} AS lines JOIN ${dim_products} USING (product_id)
