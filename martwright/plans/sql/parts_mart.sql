SELECT n.n_name,
       p.p_type,
       p.p_container,
       COUNT(DISTINCT p.p_partkey) AS parts_count,
       CAST(SUM(CAST(p.p_retailprice AS DECIMAL(18,2))) AS DOUBLE) / COUNT(p.p_retailprice) AS avg_retailprice,
       CAST(SUM(p.p_size) AS BIGINT) AS size,
       MEDIAN(p.p_retailprice) AS mean_retailprice,
       MIN(p.p_retailprice) AS min_retailprice,
       MAX(p.p_retailprice) AS max_retailprice,
       CAST(SUM(CAST(ps.ps_supplycost AS DECIMAL(18,2))) AS DOUBLE) / COUNT(ps.ps_supplycost) AS avg_supplycost,
       MEDIAN(ps.ps_supplycost) AS mean_supplycost,
       MIN(ps.ps_supplycost) AS min_supplycost,
       MAX(ps.ps_supplycost) AS max_supplycost
FROM src_partsupp ps
LEFT JOIN src_part p ON p.p_partkey = ps.ps_partkey
LEFT JOIN src_supplier s ON s.s_suppkey = ps.ps_suppkey
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
GROUP BY 1, 2, 3
ORDER BY n_name NULLS FIRST, p_type NULLS FIRST, p_container NULLS FIRST
