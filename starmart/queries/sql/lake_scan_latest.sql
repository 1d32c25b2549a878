SELECT * FROM ${parts/latest_orders}
