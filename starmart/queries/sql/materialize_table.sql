SELECT * FROM ${revenue_by_product}
