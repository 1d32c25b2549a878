SELECT * FROM ${revenue_by_product} ORDER BY total_sold DESC NULLS LAST, prod_name NULLS LAST
