SELECT coalesce(source_name, 'all') AS source_name, sale_month, count(*) AS line_count,
       sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', day)::DATE AS sale_month FROM ${union_all}) AS lines
GROUP BY sale_month, ROLLUP (lines.source_name)
