SELECT substr(o.o_orderdate, 1, 7) AS o_month,
       n.n_name,
       o.o_orderpriority,
       COUNT(o.o_orderkey) AS orders_count,
       CAST(SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) / COUNT(o.o_totalprice) AS avg_order_price,
       CAST(SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_order_price,
       MIN(o.o_totalprice) AS min_order_price,
       MAX(o.o_totalprice) AS max_order_price,
       COUNT(*) FILTER (WHERE o.o_orderstatus = 'F') AS f_order_status,
       COUNT(*) FILTER (WHERE o.o_orderstatus = 'O') AS o_order_status,
       COUNT(*) FILTER (WHERE o.o_orderstatus = 'P') AS p_order_status
FROM src_orders o
LEFT JOIN src_customer c ON c.c_custkey = o.o_custkey
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
GROUP BY 1, 2, 3
ORDER BY n_name NULLS FIRST, o_orderpriority NULLS FIRST, o_month NULLS FIRST
