WITH c AS (SELECT DISTINCT c_custkey FROM src_customer WHERE c_custkey IS NOT NULL),
o AS (
  SELECT o_custkey, COUNT(*) AS orders_count,
         CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_order_price,
         MIN(substr(o_orderdate, 1, 7)) AS first_month,
         MAX(substr(o_orderdate, 1, 7)) AS last_month
  FROM src_orders
  GROUP BY o_custkey
)
SELECT c.c_custkey, COALESCE(o.orders_count, 0) AS orders_count, o.sum_order_price, o.first_month, o.last_month
FROM c LEFT JOIN o ON o.o_custkey = c.c_custkey
