SELECT product_id, product_name, category, brand, price, rating, stock FROM ${parts/latest_products}
