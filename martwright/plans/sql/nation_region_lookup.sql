SELECT n.n_nationkey, n.n_name, n.n_regionkey, r.r_name
FROM src_nation n
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
