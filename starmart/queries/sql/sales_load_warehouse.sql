WITH after_first AS (
    SELECT * FROM sales_facts WHERE committed_at < '2024-01-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT * FROM sales_facts WHERE committed_at >= '2024-01-01' AND committed_at < '2024-07-01'
        AND (NOT EXISTS (FROM after_first) OR time_id > (SELECT max(time_id) FROM after_first))
)
SELECT * EXCLUDE (committed_at) FROM after_second
UNION ALL
SELECT * EXCLUDE (committed_at) FROM sales_facts WHERE committed_at >= '2024-07-01'
    AND (NOT EXISTS (FROM after_second) OR time_id > (SELECT max(time_id) FROM after_second))
