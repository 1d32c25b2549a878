WITH bookmarks AS (
    SELECT committed_at::DATE AS commit_date, max(max(time_id)) OVER (
        ORDER BY commit_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS bookmark
    FROM sales_facts GROUP BY commit_date
), judged AS (
    SELECT *, bookmark IS NOT NULL AND (time_id > bookmark) IS NOT TRUE AS is_missed
    FROM sales_facts JOIN bookmarks ON committed_at::DATE = commit_date
)
SELECT commit_date, bookmark, count(*) AS committed_rows,
       count(*) FILTER (is_missed) AS missed_rows,
       coalesce(sum(amount_sold) FILTER (is_missed), 0)::DECIMAL(28, 2) AS missed_amount
FROM judged GROUP BY ALL
