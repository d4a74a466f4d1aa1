WITH l AS (
  SELECT l_suppkey, TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) - TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS days
  FROM src_lineitem
)
SELECT n.n_name, COUNT(*) AS line_rows, AVG(l.days) AS delivery_days
FROM l
LEFT JOIN src_supplier s ON s.s_suppkey = l.l_suppkey
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
GROUP BY 1
