SELECT o_orderkey, o_orderdate, substr(o_orderdate, 1, 7) AS o_month
FROM src_orders
