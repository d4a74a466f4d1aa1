SELECT l_orderkey,
       COUNT(*) FILTER (WHERE l_returnflag = 'A') AS a_return_flags,
       COUNT(*) FILTER (WHERE l_returnflag = 'R') AS r_return_flags,
       COUNT(*) FILTER (WHERE l_returnflag = 'N') AS n_return_flags
FROM src_lineitem
GROUP BY l_orderkey
