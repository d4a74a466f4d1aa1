SELECT l_orderkey, l_linenumber,
       TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS ship_date,
       TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS receipt_date
FROM src_lineitem
