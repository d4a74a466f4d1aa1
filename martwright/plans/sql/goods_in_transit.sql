WITH lines AS (
  SELECT l_shipmode, TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS shipped, TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS received,
         l_receiptdate IS NULL AS open, coalesce(l_extendedprice, 0)::DECIMAL(18,2) AS price
  FROM (SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM src_lineitem)
), sound AS (SELECT * FROM lines WHERE shipped IS NOT NULL AND (open OR received >= shipped)),
days AS (SELECT l_shipmode, shipped AS day FROM sound UNION SELECT l_shipmode, received FROM sound WHERE received IS NOT NULL)
SELECT d.l_shipmode, d.day, count(*) FILTER (WHERE shipped = d.day) AS shipped_lines,
       count(*) FILTER (WHERE received = d.day) AS received_lines,
       count(*) FILTER (WHERE shipped <= d.day AND (open OR received > d.day)) AS lines_in_transit,
       coalesce(sum(price) FILTER (WHERE shipped <= d.day AND (open OR received > d.day)), 0)::DOUBLE AS value_in_transit
FROM days d JOIN sound s ON s.l_shipmode IS NOT DISTINCT FROM d.l_shipmode
GROUP BY ALL
