WITH bought AS (
  SELECT DISTINCT l_orderkey, p_type FROM src_lineitem JOIN src_part ON p_partkey = l_partkey WHERE p_type IS NOT NULL
), single AS (SELECT p_type, count(*) AS orders FROM bought GROUP BY 1),
pairs AS (
  SELECT a.p_type AS first_type, b.p_type AS second_type, count(*) AS both_orders
  FROM bought a JOIN bought b ON a.l_orderkey = b.l_orderkey AND a.p_type < b.p_type GROUP BY ALL
)
SELECT first_type, second_type, both_orders, f.orders AS first_orders, s.orders AS second_orders,
       both_orders::DOUBLE * (SELECT count(DISTINCT l_orderkey) FROM bought) / (f.orders::DOUBLE * s.orders) AS lift
FROM pairs JOIN single f ON f.p_type = first_type JOIN single s ON s.p_type = second_type
