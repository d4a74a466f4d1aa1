SELECT c.c_custkey, c.c_nationkey, c.c_mktsegment, c.c_acctbal, n.n_name
FROM src_customer c
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
