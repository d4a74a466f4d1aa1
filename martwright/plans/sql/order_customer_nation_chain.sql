SELECT o.o_orderkey, o.o_custkey, c.c_nationkey, n.n_name
FROM src_orders o
LEFT JOIN src_customer c ON c.c_custkey = o.o_custkey
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
