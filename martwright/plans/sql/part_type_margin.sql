WITH offers AS (SELECT ps_partkey, ps_suppkey, max(ps_supplycost::DECIMAL(18,2)) AS cost FROM src_partsupp GROUP BY ALL),
lines AS (
  SELECT l_shipdate[1:7] AS ship_month, p_type,
         CASE WHEN cost IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL
              THEN l_extendedprice::DECIMAL(14,2) * (1 - l_discount::DECIMAL(4,2)) END AS revenue,
         CASE WHEN l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
              THEN cost * l_quantity::DECIMAL(10,0) END AS supply_cost
  FROM src_lineitem
  LEFT JOIN src_part ON p_partkey = l_partkey
  LEFT JOIN offers ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
)
SELECT ship_month, p_type, count(*) AS lines, count(revenue) AS costed_lines,
       sum(revenue)::DOUBLE AS revenue, sum(supply_cost)::DOUBLE AS supply_cost,
       (sum(revenue) - sum(supply_cost))::DOUBLE AS margin
FROM lines GROUP BY ALL
