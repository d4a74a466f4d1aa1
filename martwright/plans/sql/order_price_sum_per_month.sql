SELECT substr(o_orderdate, 1, 7) AS o_month,
       COUNT(*) AS orders_count,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_order_price,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) / COUNT(o_totalprice) AS avg_order_price
FROM src_orders
GROUP BY 1
