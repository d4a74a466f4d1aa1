WITH dated AS (
  SELECT o_custkey, o_orderdate[1:7] AS month, o_totalprice::DECIMAL(18,2) AS price FROM src_orders
  WHERE regexp_full_match(o_orderdate[1:7], '[0-9]{4}-(0[1-9]|1[0-2])')
), cohorts AS (SELECT o_custkey, min(month) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month,
       ((month[1:4]::INT - cohort_month[1:4]::INT) * 12 + month[6:7]::INT - cohort_month[6:7]::INT)::INT AS months_since,
       cohort_size, count(DISTINCT o_custkey) AS active_customers,
       count(DISTINCT o_custkey) / cohort_size AS retention, sum(price)::DOUBLE AS sum_order_price
FROM dated JOIN cohorts USING (o_custkey) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
