WITH demand AS (
  SELECT l_partkey, l_suppkey, count(*) AS open_lines, coalesce(sum(l_quantity), 0)::BIGINT AS open_quantity
  FROM (SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM src_lineitem WHERE l_linestatus = 'O')
  GROUP BY ALL
), offers AS (
  SELECT ps_partkey, ps_suppkey, coalesce(max(ps_availqty), 0)::BIGINT AS available FROM src_partsupp GROUP BY ALL
), spare AS (
  SELECT ps_partkey, ps_suppkey, greatest(available - coalesce(open_quantity, 0), 0) AS spare
  FROM offers LEFT JOIN demand ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
)
SELECT l_partkey, l_suppkey, open_lines, open_quantity, coalesce(available, 0) AS available_quantity,
       greatest(open_quantity - coalesce(available, 0), 0) AS shortage,
       coalesce((SELECT sum(s.spare) FROM spare s WHERE s.ps_partkey = l_partkey AND s.ps_suppkey <> l_suppkey), 0)::BIGINT AS spare_elsewhere
FROM demand LEFT JOIN offers ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
