"""The salted left join returns exactly the rows of a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.operators import joins
from martwright.operators.joins import BROADCAST_ROW_LIMIT, lookup, skew_safe_left_join
from tests.conftest import assert_same_rows


def test_salted_join_equals_plain_join(spark):
    # Key 1 is hot (a third of the rows, many exact copies); key 2 has two
    # dimension rows; key 9 has none; NULL keys never match.
    fact_rows = [(1, i % 7) for i in range(600)] + [(k % 50 + 2, k) for k in range(1200)] + [(None, 5), (9, 1)]
    fact = spark.createDataFrame(fact_rows, "k long, x long")
    dim = spark.createDataFrame(
        [(1, "one"), (2, "two"), (2, "deux")] + [(k, f"n{k}") for k in range(3, 52)], "d long, name string"
    )
    plain = fact.join(dim, F.col("k") == F.col("d"), "left")
    for hot_rows in (50, 10_000):
        salted = skew_safe_left_join(fact, dim, "k", "d", hot_key_rows=hot_rows, salts=8)
        assert salted.columns == plain.columns
        assert_same_rows(salted.collect(), plain.collect())


def test_hot_key_rows_spread_over_tasks(spark):
    fact = spark.createDataFrame([(1, i) for i in range(4000)], "k long, x long")
    dim = spark.createDataFrame([(1, "one")], "d long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        salted = skew_safe_left_join(fact, dim, "k", "d", hot_key_rows=100, salts=8)
        tasks = salted.groupBy(F.spark_partition_id().alias("task")).count().collect()
        plain = fact.join(dim, F.col("k") == F.col("d"), "left")
        plain_tasks = plain.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in tasks) == 4000
    assert len(plain_tasks) == 1
    assert len(tasks) > 1


def test_only_the_largest_hot_keys_are_spread(spark, monkeypatch):
    # Keys 1 to 3 are hot and only one of them is marked; null keys are many but never match.
    rows = [(k, i) for k in (1, 2, 3) for i in range(40 * k)] + [(None, i) for i in range(200)] + [(4, 0), (5, 0)]
    fact = spark.createDataFrame(rows, "k long, x long")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (3, "three"), (4, "four"), (None, "none")], "d long, name string")
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 1)
    salted = skew_safe_left_join(fact, dim, "k", "d", hot_key_rows=10, salts=4)
    assert_same_rows(salted.collect(), fact.join(dim, F.col("k") == F.col("d"), "left").collect())


def test_marking_hot_keys_shuffles_neither_side(spark):
    fact = spark.range(BROADCAST_ROW_LIMIT + 1).select(F.col("id").alias("f"), F.rand(1).alias("x"))
    dim = spark.range(BROADCAST_ROW_LIMIT + 1).withColumnRenamed("id", "d")
    plan = skew_safe_left_join(fact, dim, "f", "d")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 2


def test_hot_keys_may_be_counted_elsewhere(spark):
    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0)], "k long, x long")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "d long, name string")
    plain = fact.join(dim, F.col("k") == F.col("d"), "left")
    counted_elsewhere = spark.createDataFrame([(2,)] * 50, "k long")
    salted = skew_safe_left_join(fact, dim, "k", "d", hot_key_rows=10, salts=4, hot_keys_from=counted_elsewhere)
    assert_same_rows(salted.collect(), plain.collect())


def test_lookup_broadcasts_no_table_above_its_bound(spark):
    fact = spark.range(1000).withColumnRenamed("id", "f")
    dim = spark.range(20).withColumnRenamed("id", "d")
    plans = [lookup(fact, dim, "f", "d", rows)._jdf.queryExecution().executedPlan().toString() for rows in (19, 20)]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_large_dimension_without_hot_keys_is_not_broadcast(spark):
    fact = spark.range(1000).withColumnRenamed("id", "f")
    dim = spark.range(BROADCAST_ROW_LIMIT + 1).withColumnRenamed("id", "d")
    joined = skew_safe_left_join(fact, dim, "f", "d")
    assert len(joined.collect()) == 1000
    final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and "BroadcastHashJoin" not in final
