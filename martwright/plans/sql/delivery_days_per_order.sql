WITH l AS (
  SELECT l_orderkey, TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) - TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS days
  FROM src_lineitem
)
SELECT l_orderkey, AVG(days) AS delivery_days, COUNT(days) AS measured_lines
FROM l
GROUP BY l_orderkey
