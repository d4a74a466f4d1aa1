SELECT ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost,
       p.p_partkey, p.p_type, p.p_container, p.p_size, p.p_retailprice,
       s.s_nationkey, n.n_name
FROM src_partsupp ps
LEFT JOIN src_part p ON p.p_partkey = ps.ps_partkey
LEFT JOIN src_supplier s ON s.s_suppkey = ps.ps_suppkey
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
