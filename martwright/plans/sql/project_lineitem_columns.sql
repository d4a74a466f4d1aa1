SELECT l_orderkey, l_extendedprice, l_discount, l_tax, l_returnflag, l_shipdate, l_receiptdate
FROM src_lineitem
