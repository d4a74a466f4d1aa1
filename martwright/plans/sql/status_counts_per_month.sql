SELECT substr(o_orderdate, 1, 7) AS o_month,
       COUNT(*) AS orders_count,
       COUNT(*) FILTER (WHERE o_orderstatus = 'F') AS f_order_status,
       COUNT(*) FILTER (WHERE o_orderstatus = 'O') AS o_order_status,
       COUNT(*) FILTER (WHERE o_orderstatus = 'P') AS p_order_status
FROM src_orders
GROUP BY 1
