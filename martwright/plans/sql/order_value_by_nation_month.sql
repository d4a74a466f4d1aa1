SELECT substr(o.o_orderdate, 1, 7) AS o_month, n.n_name,
       COUNT(*) AS line_rows,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_extendprice
FROM src_lineitem l
LEFT JOIN src_orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN src_customer c ON c.c_custkey = o.o_custkey
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
GROUP BY 1, 2
