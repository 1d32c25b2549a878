WITH first_run AS (FROM lineitem WHERE l_shipdate < '2000-01-01'),
mark AS (SELECT max(l_shipdate) FROM first_run),
second_run AS (FROM lineitem WHERE (FROM mark) IS NULL OR l_shipdate > (FROM mark)),
dimensions (table_name, table_rows, key_count) AS (
    SELECT 'customer', count(*), count(DISTINCT c_custkey) FROM customer
    UNION ALL SELECT 'part', count(*), count(DISTINCT p_partkey) FROM part
    UNION ALL SELECT 'nation', count(*), count(DISTINCT n_nationkey) FROM nation
    UNION ALL SELECT 'supplier', count(*), count(DISTINCT s_suppkey) FROM supplier
), listed (run_no, table_name, status) AS (
    VALUES (1, 'customer', 'loaded'), (1, 'part', 'loaded'), (1, 'nation', 'loaded'),
           (2, 'customer', 'kept'), (2, 'part', 'loaded'), (2, 'nation', 'kept'),
           (2, 'depot', 'failed'), (2, 'supplier', 'loaded')
)
SELECT run_no::BIGINT AS run_no, table_name, status,
       if(status = 'kept', 0, table_rows) AS landed_rows, table_rows, key_count,
       NULL::TIMESTAMP AS bookmark
FROM listed LEFT JOIN dimensions USING (table_name)
UNION ALL
SELECT 1, 'lineitem', 'loaded', count(*), count(*), count(DISTINCT l_orderkey), max(l_shipdate)
FROM first_run
UNION ALL
SELECT 2, 'lineitem', 'loaded', (SELECT count(*) FROM second_run), count(*),
       count(DISTINCT l_orderkey), max(l_shipdate)
FROM (FROM first_run UNION ALL FROM second_run)
