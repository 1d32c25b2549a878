-- After three extracts the lake shows the last full one and the deltas that follow it.
SELECT * EXCLUDE (old_mark) FROM ${parts/extract_runs}
WHERE run_no <= 3 AND committed_at IS NOT NULL
QUALIFY run_no >= max(CASE WHEN old_mark IS NULL THEN run_no END) OVER ()
