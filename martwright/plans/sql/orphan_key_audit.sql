SELECT 'src_nation' AS child_table, 'n_regionkey' AS child_column, 'src_region' AS parent_table,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE n_regionkey IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM src_region WHERE r_regionkey IS NOT NULL)) AS orphan_rows
FROM src_nation
UNION ALL
SELECT 'src_customer', 'c_nationkey', 'src_nation', COUNT(*),
       COUNT(*) FILTER (WHERE c_nationkey IS NULL),
       COUNT(*) FILTER (WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM src_nation WHERE n_nationkey IS NOT NULL))
FROM src_customer
UNION ALL
SELECT 'src_supplier', 's_nationkey', 'src_nation', COUNT(*),
       COUNT(*) FILTER (WHERE s_nationkey IS NULL),
       COUNT(*) FILTER (WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM src_nation WHERE n_nationkey IS NOT NULL))
FROM src_supplier
UNION ALL
SELECT 'src_orders', 'o_custkey', 'src_customer', COUNT(*),
       COUNT(*) FILTER (WHERE o_custkey IS NULL),
       COUNT(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM src_customer WHERE c_custkey IS NOT NULL))
FROM src_orders
UNION ALL
SELECT 'src_partsupp', 'ps_partkey', 'src_part', COUNT(*),
       COUNT(*) FILTER (WHERE ps_partkey IS NULL),
       COUNT(*) FILTER (WHERE ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM src_part WHERE p_partkey IS NOT NULL))
FROM src_partsupp
UNION ALL
SELECT 'src_partsupp', 'ps_suppkey', 'src_supplier', COUNT(*),
       COUNT(*) FILTER (WHERE ps_suppkey IS NULL),
       COUNT(*) FILTER (WHERE ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM src_supplier WHERE s_suppkey IS NOT NULL))
FROM src_partsupp
UNION ALL
SELECT 'src_lineitem', 'l_orderkey', 'src_orders', COUNT(*),
       COUNT(*) FILTER (WHERE l_orderkey IS NULL),
       COUNT(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM src_orders WHERE o_orderkey IS NOT NULL))
FROM src_lineitem
UNION ALL
SELECT 'src_lineitem', 'l_partkey', 'src_part', COUNT(*),
       COUNT(*) FILTER (WHERE l_partkey IS NULL),
       COUNT(*) FILTER (WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM src_part WHERE p_partkey IS NOT NULL))
FROM src_lineitem
UNION ALL
SELECT 'src_lineitem', 'l_suppkey', 'src_supplier', COUNT(*),
       COUNT(*) FILTER (WHERE l_suppkey IS NULL),
       COUNT(*) FILTER (WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM src_supplier WHERE s_suppkey IS NOT NULL))
FROM src_lineitem
