SELECT 'src_orders' AS source_table, 'o_orderdate' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE o_orderdate IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(o_orderdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(o_orderdate)) = 10) AS date_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(o_orderdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(o_orderdate)) > 10) AS time_rows,
       COUNT(*) FILTER (WHERE o_orderdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(o_orderdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL) AS bad_rows
FROM src_orders
UNION ALL
SELECT 'src_lineitem' AS source_table, 'l_shipdate' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE l_shipdate IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_shipdate)) = 10) AS date_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_shipdate)) > 10) AS time_rows,
       COUNT(*) FILTER (WHERE l_shipdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL) AS bad_rows
FROM src_lineitem
UNION ALL
SELECT 'src_lineitem' AS source_table, 'l_commitdate' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE l_commitdate IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_commitdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_commitdate)) = 10) AS date_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_commitdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_commitdate)) > 10) AS time_rows,
       COUNT(*) FILTER (WHERE l_commitdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_commitdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL) AS bad_rows
FROM src_lineitem
UNION ALL
SELECT 'src_lineitem' AS source_table, 'l_receiptdate' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE l_receiptdate IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_receiptdate)) = 10) AS date_rows,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NOT NULL AND length(trim(l_receiptdate)) > 10) AS time_rows,
       COUNT(*) FILTER (WHERE l_receiptdate IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) IS NULL) AS bad_rows
FROM src_lineitem
