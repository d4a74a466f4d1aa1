"""What must survive failures: old reports, stream restarts, and the places of salted rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from martwright import jobs
from martwright.functions.measures import sum_from_cents
from martwright.operators.joins import row_salt, skew_safe_left_join
from martwright.plans.refresh import Target
from martwright.sinks import overwrite_parquet
from martwright.sources.reader import SourceRoot


def test_salt_depends_on_the_row_alone(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("key"))
    salted = rows.withColumn("salt", row_salt(rows, 8))
    again = rows.repartition(7, "key").orderBy(F.desc("id"))
    assert sorted(salted.collect()) == sorted(again.withColumn("salt", row_salt(again, 8)).collect())


def test_every_hot_key_is_split_without_changing_the_join(spark):
    fact = spark.range(6000).select("id", (F.col("id") % 1500).alias("key"))
    dim = spark.range(1400).select(F.col("id").alias("number"), F.lit("x").alias("name"))
    joined = skew_safe_left_join(fact, dim, "key", "number", hot_key_rows=2, salts=4)
    assert sorted(joined.collect(), key=lambda r: r["id"]) == fact.join(dim, F.col("key") == F.col("number"), "left").orderBy("id").collect()


def test_large_sums_are_rounded_once(spark):
    total = spark.createDataFrame([(4503599627370496 + 4503599627370497,)], "c long").select(sum_from_cents(F.col("c"))).first()[0]
    assert total == 90071992547409.93


def test_failed_write_keeps_the_report(spark, scratch):
    folder = f"{scratch}/report"
    overwrite_parquet(spark.range(3), folder)
    with pytest.raises(Exception):
        overwrite_parquet(spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id")), folder)
    assert spark.read.parquet(folder).count() == 3


def test_stream_publishes_after_a_restart_and_for_an_empty_source(spark, data_dir, scratch):
    """The folder has a space in its name."""
    root = f"{scratch}/my feed"
    for table in ("orders", "customer", "nation"):
        spark.read.parquet(f"{data_dir}/sf0.001/src_{table}.parquet").write.parquet(f"{root}/{table}")
    source, name = SourceRoot(root, "", ""), f"restart_{uuid.uuid4().hex[:8]}"
    first = jobs.orders_mart_stream(spark, source, Target(f"{scratch}/marts", name)).collect()
    spark.sql(f"DROP TABLE {name}.orders")
    assert jobs.orders_mart_stream(spark, source, Target(f"{scratch}/marts", name)).collect() == first
    merged = jobs.orders_mart_incremental(spark, source, Target(f"{scratch}/merged", f"{name}_merged"))
    assert sorted(merged.collect(), key=str) == sorted(first, key=str)

    empty = SourceRoot(f"{scratch}/empty", "", "")
    for table in ("orders", "customer", "nation"):
        spark.read.parquet(f"{root}/{table}").limit(0).write.parquet(f"{scratch}/empty/{table}")
    assert jobs.orders_mart_stream(spark, empty, Target(f"{scratch}/none", f"{name}_none")).collect() == []
