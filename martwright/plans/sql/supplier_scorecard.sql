WITH lines AS (
  SELECT l_suppkey, l_returnflag, l_extendedprice::DECIMAL(18,2) AS price,
         TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) - TRY_CAST(NULLIF(regexp_extract(trim(l_commitdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS late
  FROM src_lineitem
)
SELECT s_suppkey, count(l_suppkey) AS lines, count(late) AS dated_lines, count(*) FILTER (WHERE late > 0) AS late_lines,
       avg(late) FILTER (WHERE late > 0) AS avg_days_late, count(*) FILTER (WHERE l_returnflag = 'R') AS returned_lines,
       sum(price)::DOUBLE AS sum_extendprice, (sum(price) FILTER (WHERE l_returnflag = 'R'))::DOUBLE AS returned_value
FROM (SELECT DISTINCT s_suppkey FROM src_supplier) LEFT JOIN lines ON l_suppkey = s_suppkey
GROUP BY s_suppkey
