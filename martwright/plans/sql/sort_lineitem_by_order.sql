SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_tax, l_returnflag
FROM src_lineitem
ORDER BY l_orderkey NULLS FIRST
