WITH offers AS (SELECT DISTINCT ps_partkey, ps_suppkey FROM src_partsupp)
SELECT COUNT(*) AS line_rows,
       COUNT(*) FILTER (WHERE o.ps_partkey IS NULL) AS unmatched_rows,
       COUNT(DISTINCT (l.l_partkey, l.l_suppkey)) FILTER (WHERE o.ps_partkey IS NULL) AS unmatched_pairs
FROM src_lineitem l
LEFT JOIN offers o ON o.ps_partkey = l.l_partkey AND o.ps_suppkey = l.l_suppkey
