SELECT count(*) AS row_count, max(time_id) AS bookmark FROM ${parts/extracted_sales} GROUP BY run_no
