SELECT l_orderkey,
       CAST(SUM(CAST(l_tax AS DECIMAL(18,2))) AS DOUBLE) / COUNT(l_tax) AS mean_tax,
       COUNT(l_tax) AS taxed_lines
FROM src_lineitem
GROUP BY l_orderkey
