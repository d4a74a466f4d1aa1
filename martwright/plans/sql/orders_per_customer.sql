SELECT o_custkey, COUNT(*) AS orders_count,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_order_price
FROM src_orders
GROUP BY o_custkey
