"""Writing, publishing and refreshing marts: reruns, failures, restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martwright.plans import marts
from martwright.plans.layouts import LAYOUTS, LayoutError, check_layout, layout_rows
from martwright.plans.refresh import RefreshError, Target, refresh_from_tables, refresh_marts
from martwright.sinks import PublishError, overwrite_parquet, publish_table
from martwright.sources import read_sources


@pytest.fixture()
def target(scratch):
    return Target(f"{scratch}/marts", f"db_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_overwrite_replaces_older_rows_and_schema(spark, scratch):
    folder = f"{scratch}/report"
    spark.createDataFrame([(1, "old")], "a long, b string").write.parquet(folder)
    overwrite_parquet(spark.createDataFrame([(1.5,), (2.5,)], "x double"), folder)
    assert sorted(r.x for r in spark.read.parquet(folder).collect()) == [1.5, 2.5]
    overwrite_parquet(spark.createDataFrame([(3.5,)], "x double"), folder)
    assert [r.x for r in spark.read.parquet(folder).collect()] == [3.5]


def test_publish_checks_layout_and_folder(spark, scratch, sample):
    tables = read_sources(spark, sample, ["orders", "customer", "nation"])
    folder = f"{scratch}/orders_report"
    overwrite_parquet(marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]), folder)
    names, types = LAYOUTS["orders"]
    database = f"db_{uuid.uuid4().hex[:8]}"
    with pytest.raises(LayoutError):
        publish_table(spark, database, "orders", folder, names, types[:-1])
    wrong = list(types)
    wrong[3] = "double"
    with pytest.raises(PublishError):
        publish_table(spark, database, "orders", folder, names, wrong)
    assert not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(f"{database}.orders")
    table = publish_table(spark, database, "orders", folder, names, types)
    expected = spark.read.parquet(folder).count()
    assert table.count() == expected
    # Overwrite the folder with fewer rows and publish again: only new rows are read.
    overwrite_parquet(spark.read.parquet(folder).limit(3), folder)
    assert publish_table(spark, database, "orders", folder, names, types).count() == 3
    spark.sql(f"DROP TABLE {database}.orders")
    assert spark.read.parquet(folder).count() == 3


def test_layouts_pair_up():
    assert len(layout_rows()) == 9 + 11 + 8 + 7 + 13
    with pytest.raises(LayoutError):
        check_layout("x", ["a", "a"], ["bigint", "bigint"])
    with pytest.raises(LayoutError):
        layout_rows({"x": (["a", "b"], ["bigint"])})


def test_refresh_publishes_every_mart_and_reruns_identically(spark, target, sample):
    first = refresh_marts(spark, sample, target)
    assert [m for m, _, s in first if s == "ok"] == ["lineitems", "orders", "customers", "suppliers", "parts"]
    snapshot = {m: sorted(map(tuple, spark.table(f"{target.database}.{m}").collect()), key=str) for m, _, _ in first}
    second = refresh_marts(spark, sample, target)
    assert first == second
    for mart, rows in snapshot.items():
        assert sorted(map(tuple, spark.table(f"{target.database}.{mart}").collect()), key=str) == rows
        assert os.path.isdir(target.folder(mart))


def test_failing_mart_does_not_stop_others(spark, target, sample):
    tables = read_sources(spark, sample, ["lineitem", "orders", "customer", "nation", "region", "supplier", "part", "partsupp"])

    def broken(_tables):
        return marts.customers_mart(_tables["customer"], _tables["nation"], _tables["region"]).withColumn(
            "unique_customers_count", F.col("unique_customers_count").cast("string")
        )

    with pytest.raises(RefreshError) as error:
        refresh_from_tables(spark, tables, target, builders={"customers": broken})
    summary = dict((m, s) for m, _, s in error.value.summary)
    assert summary == {"lineitems": "ok", "orders": "ok", "customers": "failed", "suppliers": "ok", "parts": "ok"}
    assert not spark.catalog.tableExists(f"{target.database}.customers")


def test_resume_rebuilds_only_what_is_not_complete(spark, target, sample):
    refresh_marts(spark, sample, target, marts=["customers", "suppliers"])
    folder_files = sorted(os.listdir(target.folder("customers")))
    # A stopped run: the orders folder holds part of a report and no table exists.
    tables = read_sources(spark, sample, ["orders", "customer", "nation"])
    partial = marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]).limit(2)
    overwrite_parquet(partial, target.folder("orders"))
    summary = refresh_marts(spark, sample, target, resume=True)
    assert all(status == "ok" for _, _, status in summary)
    assert sorted(os.listdir(target.folder("customers"))) == folder_files
    expected = marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]).count()
    assert spark.table(f"{target.database}.orders").count() == expected
    again = refresh_marts(spark, sample, target, resume=True)
    assert again == summary
