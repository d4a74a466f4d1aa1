SELECT l_orderkey, MEDIAN(l_discount) AS median_discount, COUNT(l_discount) AS lines
FROM src_lineitem
GROUP BY l_orderkey
