SELECT * EXCLUDE (run_no) FROM ${parts/extracted_sales}
