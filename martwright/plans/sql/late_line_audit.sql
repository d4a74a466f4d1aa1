WITH lines AS (
  SELECT l_orderkey, l_linenumber,
         max(TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE)) AS shipped
  FROM src_lineitem GROUP BY ALL
), seen AS (
  SELECT shipped,
         max(shipped) OVER (ORDER BY la_arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM src_linearrival JOIN lines ON l_orderkey = la_orderkey AND l_linenumber = la_linenumber
  WHERE shipped IS NOT NULL
)
SELECT strftime(shipped, '%Y-%m') AS ship_month, count(*) AS arrivals,
       count(*) FILTER (WHERE date_trunc('month', latest) > date_trunc('month', shipped)) AS late_lines,
       max(latest - shipped) FILTER (WHERE date_trunc('month', latest) > date_trunc('month', shipped)) AS max_days_late
FROM seen GROUP BY 1
