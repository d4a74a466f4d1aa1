WITH mart AS (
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
), monthly AS (
  SELECT n_name, o_month, sum(orders_count)::BIGINT AS orders_count, sum(sum_order_price::DECIMAL(30,2)) AS total,
         o_month[1:4]::INT * 12 + o_month[6:7]::INT AS number
  FROM mart WHERE regexp_full_match(o_month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY n_name, o_month
)
SELECT a.n_name, a.o_month, a.orders_count, a.total::DOUBLE AS sum_order_price, b.total::DOUBLE AS previous_sum,
       CASE WHEN b.total <> 0 THEN a.total::DOUBLE / b.total::DOUBLE END AS growth_ratio,
       (SELECT sum(c.total) FROM monthly c
        WHERE c.n_name IS NOT DISTINCT FROM a.n_name AND c.o_month[1:4] = a.o_month[1:4] AND c.number <= a.number)::DOUBLE AS year_to_date
FROM monthly a LEFT JOIN monthly b ON b.n_name IS NOT DISTINCT FROM a.n_name AND b.number = a.number - 1
