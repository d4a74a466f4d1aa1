SELECT CAST(l_orderkey AS BIGINT) AS l_orderkey,
       CAST(l_partkey AS BIGINT) AS l_partkey,
       CAST(l_suppkey AS BIGINT) AS l_suppkey,
       CAST(l_linenumber AS INTEGER) AS l_linenumber,
       CAST(l_quantity AS INTEGER) AS l_quantity,
       l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
       TRY_CAST(NULLIF(regexp_extract(trim(l_shipdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS l_shipdate,
       TRY_CAST(NULLIF(regexp_extract(trim(l_commitdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS l_commitdate,
       TRY_CAST(NULLIF(regexp_extract(trim(l_receiptdate), '^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$', 1), '') AS DATE) AS l_receiptdate,
       l_shipinstruct, l_shipmode, l_comment
FROM src_lineitem
