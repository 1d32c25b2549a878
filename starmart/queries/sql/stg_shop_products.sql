SELECT * FROM ${parts/latest_products}
