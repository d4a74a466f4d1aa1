SELECT s_nationkey, MEDIAN(s_acctbal) AS median_acctbal, MIN(s_acctbal) AS min_acctbal, MAX(s_acctbal) AS max_acctbal
FROM src_supplier
GROUP BY s_nationkey
