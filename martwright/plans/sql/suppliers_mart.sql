SELECT r.r_name,
       n.n_name,
       COUNT(DISTINCT s.s_suppkey) AS unique_supplers_count,
       CAST(SUM(CAST(s.s_acctbal AS DECIMAL(18,2))) AS DOUBLE) / COUNT(s.s_acctbal) AS avg_acctbal,
       MEDIAN(s.s_acctbal) AS mean_acctbal,
       MIN(s.s_acctbal) AS min_acctbal,
       MAX(s.s_acctbal) AS max_acctbal
FROM src_supplier s
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
GROUP BY 1, 2
ORDER BY n_name NULLS FIRST, r_name NULLS FIRST
