SELECT l_orderkey, l_linenumber, l_shipdate, l_receiptdate,
       CASE WHEN l_shipdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL THEN 'ship' ELSE 'receipt' END AS reason
FROM src_lineitem
WHERE (l_shipdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL)
   OR (l_receiptdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL)
