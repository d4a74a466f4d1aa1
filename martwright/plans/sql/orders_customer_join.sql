SELECT o.o_orderkey, o.o_custkey, o.o_totalprice, c.c_nationkey, c.c_mktsegment
FROM src_orders o
LEFT JOIN src_customer c ON c.c_custkey = o.o_custkey
