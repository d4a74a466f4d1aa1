WITH offers AS (
  SELECT ps_partkey, COUNT(*) AS offers, COUNT(DISTINCT ps_suppkey) AS distinct_suppliers,
         MIN(ps_supplycost) AS min_supplycost
  FROM src_partsupp
  GROUP BY ps_partkey
),
nations AS (
  SELECT ps.ps_partkey, COUNT(DISTINCT s.s_nationkey) AS supplier_nations
  FROM (SELECT DISTINCT ps_partkey, ps_suppkey FROM src_partsupp) ps
  JOIN src_supplier s ON s.s_suppkey = ps.ps_suppkey
  GROUP BY ps.ps_partkey
)
SELECT p.p_partkey, p.p_type,
       COALESCE(o.offers, 0) AS offers,
       COALESCE(o.distinct_suppliers, 0) AS distinct_suppliers,
       COALESCE(n.supplier_nations, 0) AS supplier_nations,
       o.min_supplycost
FROM src_part p
LEFT JOIN offers o ON o.ps_partkey = p.p_partkey
LEFT JOIN nations n ON n.ps_partkey = p.p_partkey
