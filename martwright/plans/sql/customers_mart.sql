SELECT r.r_name,
       n.n_name,
       c.c_mktsegment,
       COUNT(DISTINCT c.c_custkey) AS unique_customers_count,
       CAST(SUM(CAST(c.c_acctbal AS DECIMAL(18,2))) AS DOUBLE) / COUNT(c.c_acctbal) AS avg_acctbal,
       CAST(SUM(CAST(c.c_acctbal AS DECIMAL(18,2))) AS DOUBLE) / COUNT(c.c_acctbal) AS mean_acctbal,
       MIN(c.c_acctbal) AS min_acctbal,
       MAX(c.c_acctbal) AS max_acctbal
FROM src_customer c
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
GROUP BY 1, 2, 3
ORDER BY n_name NULLS FIRST, c_mktsegment NULLS FIRST, r_name NULLS FIRST
