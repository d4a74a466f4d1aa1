"""Physical plans: pruned scans, checked broadcasts, no Python in the hot path."""

from __future__ import annotations

import pytest

from martwright import jobs
from martwright.plans import marts
from martwright.sources import read_sources


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_sources(
        spark,
        f"{data_dir}/sf0.001",
        ["lineitem", "orders", "customer", "nation", "region", "supplier", "part", "partsupp"],
    )


def test_scans_read_only_needed_columns(tables):
    text = plan(marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]))
    assert "o_comment" not in text and "o_clerk" not in text and "c_comment" not in text and "c_name" not in text
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint" in text


def test_small_dimensions_are_broadcast(tables):
    text = plan(marts.customers_mart(tables["customer"], tables["nation"], tables["region"]))
    assert text.count("BroadcastHashJoin") == 2


def test_reports_use_no_python_and_no_whole_group_median(tables):
    built = [
        marts.lineitems_mart(tables["lineitem"]),
        marts.suppliers_mart(tables["supplier"], tables["nation"], tables["region"]),
        marts.parts_mart(tables["partsupp"], tables["part"], tables["supplier"], tables["nation"]),
    ]
    for frame in built:
        text = plan(frame)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "percentile(" not in text.lower() and "median(" not in text.lower()


def test_orders_are_reduced_before_the_customer_join(tables):
    text = plan(marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]))
    join_at = text.find("Join")
    first_aggregate = text.rfind("HashAggregate(keys=[o_custkey")
    assert first_aggregate > join_at > -1


def test_line_sort_can_split_one_order(spark, data_dir):
    text = plan(jobs.sort_lineitem_by_order(spark, f"{data_dir}/sf0.001"))
    assert "rangepartitioning(l_orderkey" in text and "l_linenumber" in text.split("rangepartitioning(")[1].split(")")[0]


def test_offers_of_a_small_file_are_counted_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(marts, "OFFERS_PER_TASK", 100)
    offers = spark.range(950).selectExpr("id % 50 AS ps_partkey", "id % 7 AS ps_suppkey", "id / 4D AS ps_supplycost").coalesce(1)
    part = spark.range(50).selectExpr("id AS p_partkey", "'type' AS p_type", "'box' AS p_container", "id AS p_size", "id / 2D AS p_retailprice")
    supplier = spark.range(7).selectExpr("id AS s_suppkey", "0L AS s_nationkey")
    nation = spark.createDataFrame([(0, "PERU")], "n_nationkey long, n_name string")
    counts = marts.offer_value_counts(offers, part, supplier, nation)
    assert ", 10), REPARTITION_BY_NUM" in plan(counts)
    report = marts.parts_mart(offers, part, supplier, nation).collect()
    assert [(r["n_name"], r["parts_count"], r["min_supplycost"], r["max_supplycost"]) for r in report] == [("PERU", 50, 0.0, 237.25)]
