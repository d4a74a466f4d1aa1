SELECT mart, CAST(position AS INTEGER) AS position, column_name, data_type
FROM (VALUES
  ('lineitems', 1, 'l_orderkey', 'bigint'),
  ('lineitems', 2, 'count', 'bigint'),
  ('lineitems', 3, 'sum_extendprice', 'double'),
  ('lineitems', 4, 'mean_discount', 'double'),
  ('lineitems', 5, 'mean_tax', 'double'),
  ('lineitems', 6, 'delivery_days', 'double'),
  ('lineitems', 7, 'a_return_flags', 'bigint'),
  ('lineitems', 8, 'r_return_flags', 'bigint'),
  ('lineitems', 9, 'n_return_flags', 'bigint'),
  ('orders', 1, 'o_month', 'string'),
  ('orders', 2, 'n_name', 'string'),
  ('orders', 3, 'o_orderpriority', 'string'),
  ('orders', 4, 'orders_count', 'bigint'),
  ('orders', 5, 'avg_order_price', 'double'),
  ('orders', 6, 'sum_order_price', 'double'),
  ('orders', 7, 'min_order_price', 'double'),
  ('orders', 8, 'max_order_price', 'double'),
  ('orders', 9, 'f_order_status', 'bigint'),
  ('orders', 10, 'o_order_status', 'bigint'),
  ('orders', 11, 'p_order_status', 'bigint'),
  ('customers', 1, 'r_name', 'string'),
  ('customers', 2, 'n_name', 'string'),
  ('customers', 3, 'c_mktsegment', 'string'),
  ('customers', 4, 'unique_customers_count', 'bigint'),
  ('customers', 5, 'avg_acctbal', 'double'),
  ('customers', 6, 'mean_acctbal', 'double'),
  ('customers', 7, 'min_acctbal', 'double'),
  ('customers', 8, 'max_acctbal', 'double'),
  ('suppliers', 1, 'r_name', 'string'),
  ('suppliers', 2, 'n_name', 'string'),
  ('suppliers', 3, 'unique_supplers_count', 'bigint'),
  ('suppliers', 4, 'avg_acctbal', 'double'),
  ('suppliers', 5, 'mean_acctbal', 'double'),
  ('suppliers', 6, 'min_acctbal', 'double'),
  ('suppliers', 7, 'max_acctbal', 'double'),
  ('parts', 1, 'n_name', 'string'),
  ('parts', 2, 'p_type', 'string'),
  ('parts', 3, 'p_container', 'string'),
  ('parts', 4, 'parts_count', 'bigint'),
  ('parts', 5, 'avg_retailprice', 'double'),
  ('parts', 6, 'size', 'bigint'),
  ('parts', 7, 'mean_retailprice', 'double'),
  ('parts', 8, 'min_retailprice', 'double'),
  ('parts', 9, 'max_retailprice', 'double'),
  ('parts', 10, 'avg_supplycost', 'double'),
  ('parts', 11, 'mean_supplycost', 'double'),
  ('parts', 12, 'min_supplycost', 'double'),
  ('parts', 13, 'max_supplycost', 'double')
) AS layouts(mart, position, column_name, data_type)
