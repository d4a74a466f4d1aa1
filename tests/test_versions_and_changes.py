"""Versioned reports through stops and losses, what changed between versions, and merges by range."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martwright.plans import marts
from martwright.plans.audits import late_line_audit
from martwright.plans.changes import changed_rows, content_of, mart_freshness, refresh_with_contents, all_columns
from martwright.plans.refresh import Target, refresh_marts
from martwright.plans.trends import order_month_trend
from martwright.sinks.files import overwrite_parquet
from martwright.sinks.versions import is_complete, location, point_table_at, turn_back, write_version
from martwright.sources import read_sources
from martwright.streaming.ranges import RangedStore, merge_offers_batch
from tests.conftest import assert_same_rows


@pytest.fixture()
def target(scratch):
    return Target(f"{scratch}/marts", f"db_{uuid.uuid4().hex[:8]}")


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_readers_always_find_a_version_and_can_go_back(spark, target):
    def show(path):
        return point_table_at(spark, target.database, "t", path, ["id"], ["bigint"])

    first, second = (write_version(spark.range(n), f"{target.root}/t") for n in (3, 5))
    assert first < second
    assert show(first).count() == 3 and is_complete(spark, target.database, "t")
    assert show(second).count() == 5
    assert turn_back(spark, target.database, "t").count() == 3
    assert turn_back(spark, target.database, "t").count() == 5
    assert spark.read.parquet(first).count() == 3


@pytest.mark.parametrize("stop", ["after the write", "before the switch", "folder lost", "file lost"])
def test_resume_after_a_stop_at_any_step(spark, target, data_dir, stop):
    source = f"{data_dir}/sf0.001"
    mart = f"{target.database}.customers"
    refresh_marts(spark, source, target, marts=["customers"])
    whole, shown = rows_of(spark.table(mart)), location(spark, target.database, "customers").removeprefix("file:")
    if stop == "after the write":
        write_version(spark.table(mart).limit(2), target.folder("customers"))
    elif stop == "before the switch":
        other = write_version(spark.table(mart).limit(2), target.folder("customers"))
        spark.sql(f"ALTER TABLE {mart} SET TBLPROPERTIES ('martwright.version' = '{other}')")
        assert not is_complete(spark, target.database, "customers")
    elif stop == "folder lost":
        os.rename(shown, f"{shown}-aside")
    else:
        part = next(f for f in os.listdir(shown) if f.startswith("part-"))
        os.rename(f"{shown}/{part}", f"{target.root}/{part}")
    summary = refresh_marts(spark, source, target, marts=["customers"], resume=True)
    assert summary == [("customers", len(whole), "ok")]
    assert rows_of(spark.table(mart)) == whole
    kept = location(spark, target.database, "customers").removeprefix("file:") == shown
    assert kept == (stop == "after the write")


def test_changed_rows(spark):
    schema = "k string, n long, x double"
    before = spark.createDataFrame([("a", 1, 1.0), (None, 1, None), ("b", None, 2.0), ("gone", 1, 1.0), ("c", 1, 1.0)], schema)
    after = spark.createDataFrame([("a", 1, 1.0 + 1e-12), (None, 1, None), ("b", 0, 2.0), ("new", 1, 1.0), ("c", 1, None)], schema)
    assert tuple(changed_rows(before, after, ["k"]).first()) == (5, 5, 1, 1, 2)
    assert tuple(changed_rows(before.limit(0), after, ["k"]).first()) == (0, 5, 5, 0, 0)


def test_contents_ignore_order_and_files_but_count_repeats(spark):
    rows = [(1, None, "a"), (2, "a", None), (2, "a", None), (3, "", "b")]
    table = spark.createDataFrame(rows, "n long, s string, t string")
    same = spark.createDataFrame(rows[::-1], "n long, s string, t string").repartition(3).select("t", "n", "s")
    assert content_of(table) == content_of(same)
    others = [table.distinct(), table.fillna(""), table.select("n", F.col("t").alias("s"), F.col("s").alias("t")), table.unionAll(table)]
    assert len({content_of(t)[0] for t in [table, *others]}) == 5


def test_only_marts_of_changed_sources_are_stale(spark, target, data_dir):
    source = f"{data_dir}/sf0.001"
    unknown = mart_freshness(spark, target, all_columns(spark, source)).collect()
    assert all(r["mart_stale"] and r["built_rows"] is None for r in unknown)
    refresh_with_contents(spark, source, target)
    now = all_columns(spark, source)
    assert not any(r["changed"] or r["mart_stale"] for r in mart_freshness(spark, target, now).collect())
    now["region"] = now["region"].withColumn("r_comment", F.when(F.col("r_regionkey") == 1, "other").otherwise(F.col("r_comment")))
    found = mart_freshness(spark, target, now, "src_").collect()
    assert {r["source_table"] for r in found if r["changed"]} == {"src_region"}
    assert {r["mart"] for r in found if r["mart_stale"]} == {"customers", "suppliers"}


def test_merges_leave_untouched_ranges_alone(spark, scratch, data_dir):
    tables = read_sources(spark, f"{data_dir}/odd", ["partsupp", "part", "supplier", "nation"])
    fixed = [tables[name] for name in ("part", "supplier", "nation")]
    store = RangedStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "parts", ranges=8)
    one = tables["partsupp"].where("ps_suppkey = 1").limit(2)
    merge_offers_batch(spark, store, "rest", tables["partsupp"].exceptAll(one), *fixed)
    first = os.listdir(store.version_path(1, "state"))
    merged = merge_offers_batch(spark, store, "one", one, *fixed)
    written = [f for f in os.listdir(store.version_path(2, "state")) if f.startswith("range=")]
    assert 1 <= len(written) <= 2 and os.listdir(store.version_path(1, "state")) == first
    assert_same_rows(merged.collect(), marts.parts_mart(tables["partsupp"], *fixed).collect())
    again = merge_offers_batch(spark, store, "one", one, *fixed)
    assert store.latest(spark) == 2 and rows_of(again) == rows_of(merged)
    assert merge_offers_batch(spark, store, "none", one.limit(0), *fixed).count() == again.count()


def test_a_merge_computes_anew_only_the_groups_of_its_batch(spark, scratch, data_dir):
    tables = read_sources(spark, f"{data_dir}/odd", ["partsupp", "part", "supplier", "nation"])
    fixed = [tables[name] for name in ("part", "supplier", "nation")]
    store = RangedStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "parts", ranges=2)
    late = tables["partsupp"].where("ps_suppkey = 1").limit(3)
    merge_offers_batch(spark, store, "rest", tables["partsupp"].exceptAll(late), *fixed)
    # A store from before rows were marked holds only the counts.
    state = store.version_path(1, "state")
    overwrite_parquet(spark.read.parquet(state).drop("__touched"), state, ["range"])
    merged = merge_offers_batch(spark, store, "late", late, *fixed)
    marked = spark.read.parquet(store.version_path(2, "state")).where("__touched").select("__group.g.*").distinct()
    groups = marts.offer_bridge(late, *fixed).select(*marts.PARTS_GROUP).distinct()
    assert rows_of(marked) == rows_of(groups) and 0 < marked.count() < merged.count()
    assert_same_rows(merged.collect(), marts.parts_mart(tables["partsupp"], *fixed).collect())


def test_lines_are_late_only_after_strictly_earlier_arrivals(spark):
    day = 86_400
    lines = [(1, 1, "2020-02-01"), (1, 2, "2020-01-31"), (1, 3, "2020-01-30 10:00:00"), (1, 4, "n/a"), (1, 5, "2020-03-01"), (1, 1, "2020-02-01")]
    log = [(1, 1, day), (1, 2, day), (1, 3, day + 1), (1, 4, 0), (9, 9, 0), (1, 2, 5 * day), (1, 5, 9 * day)]
    found = late_line_audit(
        spark.createDataFrame(log, "la_orderkey long, la_linenumber int, la_arrived_at long"),
        spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, l_shipdate string"),
    )
    assert rows_of(found) == [("2020-01", 3, 2, 2), ("2020-02", 1, 0, None), ("2020-03", 1, 0, None)]


def test_trend_does_not_bridge_missing_months(spark):
    rows = [("2019-12", 10.0), ("2020-01", 20.0), ("2020-01", None), ("2020-03", 0.0), ("2020-04", 5.5), ("n/a", 9.0), ("2020-13", 9.0)]
    mart = spark.createDataFrame([(None, m, 1, v) for m, v in rows], "n_name string, o_month string, orders_count long, sum_order_price double")
    found = order_month_trend(mart).orderBy("o_month").drop("n_name").collect()
    assert [tuple(r) for r in found] == [
        ("2019-12", 1, 10.0, None, None, 10.0),
        ("2020-01", 2, 20.0, 10.0, 2.0, 20.0),
        ("2020-03", 1, 0.0, None, None, 20.0),
        ("2020-04", 1, 5.5, 0.0, None, 25.5),
    ]
