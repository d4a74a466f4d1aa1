SELECT c.c_custkey, c.c_nationkey, n.n_name, r.r_name
FROM src_customer c
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
