SELECT run_no, CASE WHEN old_mark IS NULL THEN 'full' ELSE 'incremental' END AS extract_mode,
       count(committed_at) AS row_count, sum(amount_sold)::DECIMAL(28, 2) AS amount_total,
       strftime(greatest(old_mark, max(time_id)), '%Y-%m-%dT%H:%M:%S.%f') AS bookmark
FROM ${parts/extract_runs} GROUP BY run_no, old_mark
