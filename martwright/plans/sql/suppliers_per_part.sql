SELECT ps_partkey, COUNT(*) AS offer_rows, COUNT(DISTINCT ps_suppkey) AS distinct_suppliers
FROM src_partsupp
GROUP BY ps_partkey
