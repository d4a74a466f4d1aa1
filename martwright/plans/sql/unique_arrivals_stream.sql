SELECT la_arrivalkey, la_orderkey, la_linenumber, la_arrived_at
FROM src_linearrival
QUALIFY la_arrived_at - lag(la_arrived_at) OVER (
  PARTITION BY la_orderkey, la_linenumber ORDER BY la_arrived_at, la_arrivalkey
) <= 90 * 86400 IS NOT TRUE
