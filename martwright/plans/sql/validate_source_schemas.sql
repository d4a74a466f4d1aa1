WITH required(source_table, column_name, kind, position) AS (VALUES
  ('src_region', 'r_regionkey', 'integer', 0),
  ('src_region', 'r_name', 'text', 1),
  ('src_nation', 'n_nationkey', 'integer', 2),
  ('src_nation', 'n_name', 'text', 3),
  ('src_nation', 'n_regionkey', 'integer', 4),
  ('src_customer', 'c_custkey', 'integer', 5),
  ('src_customer', 'c_nationkey', 'integer', 6),
  ('src_customer', 'c_acctbal', 'number', 7),
  ('src_customer', 'c_mktsegment', 'text', 8),
  ('src_supplier', 's_suppkey', 'integer', 9),
  ('src_supplier', 's_nationkey', 'integer', 10),
  ('src_supplier', 's_acctbal', 'number', 11),
  ('src_part', 'p_partkey', 'integer', 12),
  ('src_part', 'p_type', 'text', 13),
  ('src_part', 'p_size', 'integer', 14),
  ('src_part', 'p_container', 'text', 15),
  ('src_part', 'p_retailprice', 'number', 16),
  ('src_partsupp', 'ps_partkey', 'integer', 17),
  ('src_partsupp', 'ps_suppkey', 'integer', 18),
  ('src_partsupp', 'ps_supplycost', 'number', 19),
  ('src_orders', 'o_orderkey', 'integer', 20),
  ('src_orders', 'o_custkey', 'integer', 21),
  ('src_orders', 'o_orderstatus', 'text', 22),
  ('src_orders', 'o_totalprice', 'number', 23),
  ('src_orders', 'o_orderdate', 'date', 24),
  ('src_orders', 'o_orderpriority', 'text', 25),
  ('src_lineitem', 'l_orderkey', 'integer', 26),
  ('src_lineitem', 'l_extendedprice', 'number', 27),
  ('src_lineitem', 'l_discount', 'number', 28),
  ('src_lineitem', 'l_tax', 'number', 29),
  ('src_lineitem', 'l_returnflag', 'text', 30),
  ('src_lineitem', 'l_shipdate', 'date', 31),
  ('src_lineitem', 'l_receiptdate', 'date', 32)
),
found AS (
  SELECT 'src_customer' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_customer)
  UNION ALL
  SELECT 'src_lineitem' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_lineitem)
  UNION ALL
  SELECT 'src_nation' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_nation)
  UNION ALL
  SELECT 'src_orders' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_orders)
  UNION ALL
  SELECT 'src_part' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_part)
  UNION ALL
  SELECT 'src_partsupp' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_partsupp)
  UNION ALL
  SELECT 'src_region' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_region)
  UNION ALL
  SELECT 'src_supplier' AS source_table, lower(column_name) AS column_name, column_type FROM (DESCRIBE src_supplier)
),
typed AS (
  SELECT source_table, column_name,
         CASE column_type
           WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
           WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
           WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
           ELSE lower(column_type) END AS found_type
  FROM found
)
SELECT r.source_table, r.column_name, t.found_type,
       COALESCE(CASE r.kind
         WHEN 'integer' THEN t.found_type IN ('bigint', 'int', 'smallint', 'tinyint')
         WHEN 'number' THEN t.found_type IN ('bigint', 'int', 'smallint', 'tinyint', 'double', 'float')
                            OR t.found_type LIKE 'decimal%'
         WHEN 'text' THEN t.found_type = 'string'
         WHEN 'date' THEN t.found_type IN ('string', 'date', 'timestamp', 'timestamp_ntz')
       END, false) AS ok
FROM required r
LEFT JOIN typed t ON t.source_table = r.source_table AND t.column_name = r.column_name
ORDER BY r.position
