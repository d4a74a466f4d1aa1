SELECT c_nationkey, COUNT(*) AS customer_rows, COUNT(DISTINCT c_custkey) AS unique_customers
FROM src_customer
GROUP BY c_nationkey
