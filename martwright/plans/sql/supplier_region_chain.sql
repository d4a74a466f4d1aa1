SELECT s.s_suppkey, s.s_nationkey, n.n_name, r.r_name
FROM src_supplier s
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
