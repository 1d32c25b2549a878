-- The rows that each of four extracts lands, given the bookmark left by the one before.
WITH runs (run_no, previous, seen_before) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-01-01'),
           (2, TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01'),
           (3, TIMESTAMP '2024-07-01', TIMESTAMP 'infinity'),
           (4, TIMESTAMP 'infinity', TIMESTAMP 'infinity')
), marked AS (
    SELECT *, (SELECT max(time_id) FROM sales_facts WHERE committed_at < previous) AS old_mark
    FROM runs
)
SELECT run_no::BIGINT AS run_no, old_mark, sales_facts.*
FROM marked LEFT JOIN sales_facts
    ON committed_at < seen_before AND (old_mark IS NULL OR time_id > old_mark)
