SELECT c_mktsegment, c_nationkey, c_custkey, c_acctbal
FROM src_customer
ORDER BY c_mktsegment NULLS FIRST, c_nationkey NULLS FIRST, c_custkey NULLS FIRST
