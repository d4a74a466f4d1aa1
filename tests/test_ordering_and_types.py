"""Global row order of sorted outputs, and equal reports from differently typed dates."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright import jobs
from martwright.plans import marts
from tests.conftest import assert_same_rows


def _nulls_first_key(value):
    return (0, b"") if value is None else (1, value.encode() if isinstance(value, str) else value)


def test_line_sort_is_global(spark, data_dir):
    rows = jobs.sort_lineitem_by_order(spark, f"{data_dir}/odd").collect()
    keys = [r.l_orderkey for r in rows]
    assert len(rows) == spark.read.parquet(f"{data_dir}/odd/src_lineitem.parquet").count()
    assert [_nulls_first_key(k) for k in keys] == sorted(_nulls_first_key(k) for k in keys)


def test_customer_sort_is_global_and_bytewise(spark, data_dir):
    rows = jobs.sort_customers_by_segment_nation(spark, f"{data_dir}/odd").collect()
    keys = [tuple(_nulls_first_key(v) for v in (r.c_mktsegment, r.c_nationkey, r.c_custkey)) for r in rows]
    assert keys == sorted(keys)
    segments = [r.c_mktsegment for r in rows if r.c_mktsegment is not None]
    assert segments.index(min(segments)) == 0


def test_reports_agree_across_date_types(spark):
    text = spark.createDataFrame(
        [(1, 1, "F", 10.0, "2021-01-05", "1-URGENT"), (2, 1, "O", 20.0, "2021-02-10", "1-URGENT"),
         (3, 2, "P", 30.0, None, "2-HIGH")],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate string, "
        "o_orderpriority string",
    )
    as_date = text.withColumn("o_orderdate", F.to_date("o_orderdate"))
    as_timestamp = text.withColumn("o_orderdate", F.to_timestamp("o_orderdate"))
    customer = spark.createDataFrame([(1, 0), (2, 0)], "c_custkey long, c_nationkey long")
    nation = spark.createDataFrame([(0, "A")], "n_nationkey long, n_name string")
    expected = marts.orders_mart(text, customer, nation).collect()
    for variant in (as_date, as_timestamp):
        assert_same_rows(marts.orders_mart(variant, customer, nation).collect(), expected)

    lines = spark.createDataFrame(
        [(1, 10.0, 0.01, 0.02, "A", "2021-01-05", "2021-01-09"), (1, 20.0, 0.03, 0.02, "R", "2021-01-07", None)],
        "l_orderkey long, l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_shipdate string, l_receiptdate string",
    )
    typed = lines.withColumn("l_shipdate", F.to_timestamp("l_shipdate")).withColumn(
        "l_receiptdate", F.to_date("l_receiptdate")
    )
    assert_same_rows(marts.lineitems_mart(typed).collect(), marts.lineitems_mart(lines).collect())
    assert marts.lineitems_mart(lines).collect()[0].delivery_days == 4.0
