SELECT 'src_region' AS source_table, CAST(r_regionkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_region WHERE r_regionkey IS NOT NULL GROUP BY ALL) v
GROUP BY r_regionkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_nation' AS source_table, CAST(n_nationkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_nation WHERE n_nationkey IS NOT NULL GROUP BY ALL) v
GROUP BY n_nationkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_customer' AS source_table, CAST(c_custkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_customer WHERE c_custkey IS NOT NULL GROUP BY ALL) v
GROUP BY c_custkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_supplier' AS source_table, CAST(s_suppkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_supplier WHERE s_suppkey IS NOT NULL GROUP BY ALL) v
GROUP BY s_suppkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_part' AS source_table, CAST(p_partkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_part WHERE p_partkey IS NOT NULL GROUP BY ALL) v
GROUP BY p_partkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_orders' AS source_table, CAST(o_orderkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_orders WHERE o_orderkey IS NOT NULL GROUP BY ALL) v
GROUP BY o_orderkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_partsupp' AS source_table, CAST(ps_partkey AS VARCHAR) || '|' || CAST(ps_suppkey AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_partsupp WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL GROUP BY ALL) v
GROUP BY ps_partkey, ps_suppkey
HAVING SUM(copies) >= 2
UNION ALL
SELECT 'src_lineitem' AS source_table, CAST(l_orderkey AS VARCHAR) || '|' || CAST(l_linenumber AS VARCHAR) AS key_text, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS copies FROM src_lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY ALL) v
GROUP BY l_orderkey, l_linenumber
HAVING SUM(copies) >= 2
