SELECT o_orderpriority, MIN(o_totalprice) AS min_order_price, MAX(o_totalprice) AS max_order_price
FROM src_orders
GROUP BY o_orderpriority
