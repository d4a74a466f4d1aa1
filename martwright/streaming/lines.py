"""Keeping the per-order line report current by rewriting only the key ranges that a batch touches.

State and report are cut into blocks of neighbouring order keys.  Orders get rising keys,
so a batch of new lines falls into few blocks, however much has been stored before.  A
merge writes these blocks anew, to folders named after the run, and leaves the files of
all others alone::

    <root>/state/run=<run>/block=<block>     how often each discount occurs in each order,
                                             with partial sums of the other measures
    <root>/report/run=<run>/block=<block>    the rows of the report
    <root>/v<version>/blocks                 which run holds each block as of a version

The published mart is a view that joins the report's folders with one version's list of
blocks.  Replacing the view is the last step, so readers see whole versions only.  Files
of a merge that stopped midway are in no list and are never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import cents, count_equal, mean_from_cents, sum_from_cents
from martwright.operators.quantiles import median_from_value_counts
from martwright.plans.layouts import LAYOUTS, layout_schema
from martwright.plans.marts import delivery_days
from martwright.sinks.catalog import publish_view, quote
from martwright.sinks.files import overwrite_parquet
from martwright.streaming.incremental import KEY, MartStore, already_merged, keyed

BLOCKS = "version long, block long, run string"
ADDITIVE = ["copies", "rows", "price_cents", "priced", "tax_cents", "taxed", "day_sum", "days", "flag_a", "flag_r", "flag_n"]


@dataclass(frozen=True)
class BlockStore(MartStore):
    """A store whose state and report are kept in blocks of ``width`` neighbouring order keys."""

    width: int = 1_000_000

    def folder(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    def block(self) -> Column:
        """The block of a row by its ``l_orderkey``; rows without a key share one."""
        return F.expr(f"coalesce(l_orderkey div {self.width}, -1)")

    def blocks(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.schema(BLOCKS).parquet(self.version_path(version, "blocks"))

    def publish(self, spark: SparkSession, version: int) -> DataFrame:
        names, types = LAYOUTS[self.mart]
        columns = ", ".join(f"r.{quote(name)}" for name in names)
        report, blocks = quote(self.folder("report")), quote(self.version_path(version, "blocks"))
        query = (
            f"SELECT {columns} FROM parquet.{report} r JOIN parquet.{blocks} b "
            f"ON r.run = b.run AND r.block = b.block WHERE b.version = {version}"
        )
        return publish_view(spark, self.database, self.mart, query, names, types)

    def publish_latest(self, spark: SparkSession) -> DataFrame:
        return self.publish(spark, self.opened(spark))

    def report(self, spark: SparkSession) -> DataFrame | None:
        return None if self.latest(spark) is None else self.publish_latest(spark)

    def opened(self, spark: SparkSession) -> int:
        """The latest version; in a new store version 0, which has no blocks."""
        version = self.latest(spark)
        if version is None:
            version = 0
            # A file without rows tells readers the report's columns.
            nothing = spark.createDataFrame([], layout_schema(self.mart))
            nothing.write.mode("append").parquet(f"{self.folder('report')}/run=none/block=-1")
            overwrite_parquet(spark.createDataFrame([], BLOCKS), self.version_path(version, "blocks"))
        return version

    def read(self, spark: SparkSession, part: str, blocks: DataFrame, like: DataFrame) -> DataFrame:
        """``part`` of the listed blocks, with the columns of ``like``.  One row per block reaches the driver."""
        folders = [f"{self.folder(part)}/run={r['run']}/block={r['block']}" for r in blocks.collect()]
        return spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)

    def write(self, part: str, rows: DataFrame, run: str) -> None:
        placed = rows.withColumn("block", self.block()).repartition("block").sortWithinPartitions("block", "l_orderkey")
        placed.write.partitionBy("block").parquet(f"{self.folder(part)}/run={run}")


def discount_counts(lineitem: DataFrame) -> DataFrame:
    """Per order and discount, the number of lines and the additive parts of the report's measures."""
    flag = F.col("l_returnflag")
    lines = lineitem.select(
        "l_orderkey",
        F.col("l_discount").cast("double").alias("discount"),
        "l_extendedprice",
        "l_tax",
        "l_returnflag",
        delivery_days(lineitem).alias("__days"),
    )
    return lines.groupBy("l_orderkey", "discount").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("l_orderkey").alias("rows"),
        F.sum(cents(F.col("l_extendedprice"))).alias("price_cents"),
        F.count("l_extendedprice").alias("priced"),
        F.sum(cents(F.col("l_tax"))).alias("tax_cents"),
        F.count("l_tax").alias("taxed"),
        F.sum("__days").alias("day_sum"),
        F.count("__days").alias("days"),
        count_equal(flag, "A").alias("flag_a"),
        count_equal(flag, "R").alias("flag_r"),
        count_equal(flag, "N").alias("flag_n"),
    )


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The line report of the orders in ``counts``, which comes from ``discount_counts``."""
    discounts = counts.where("discount IS NOT NULL").select("l_orderkey", "discount", "copies")
    medians = median_from_value_counts(discounts, ["l_orderkey"], "discount", "copies", "mean_discount")
    measures = (
        counts.groupBy("l_orderkey")
        .agg(*[F.sum(c).alias(c) for c in ADDITIVE])
        .select(
            "l_orderkey",
            F.col("rows").alias("count"),
            sum_from_cents(F.col("price_cents")).alias("sum_extendprice"),
            mean_from_cents(F.col("tax_cents"), F.col("taxed")).alias("mean_tax"),
            F.when(F.col("days") > 0, F.col("day_sum") / F.col("days")).alias("delivery_days"),
            F.col("flag_a").alias("a_return_flags"),
            F.col("flag_r").alias("r_return_flags"),
            F.col("flag_n").alias("n_return_flags"),
        )
    )
    joined = keyed(measures, ["l_orderkey"]).join(keyed(medians, ["l_orderkey"]).drop("l_orderkey"), KEY, "left")
    return joined.select(*LAYOUTS["lineitems"][0])


def merge_lineitems_batch(spark: SparkSession, store: BlockStore, batch_id: str | list[str], lineitem: DataFrame) -> DataFrame:
    """Merge one batch of order lines into the stored lineitems mart and republish it.

    Report rows of orders in the batch are computed anew from all lines of these orders
    seen so far; rows of other orders are carried over, and blocks without an order of the
    batch are not even read.  A batch already in the merge log changes nothing.
    """
    if already_merged(spark, store, batch_id):
        return store.publish_latest(spark)
    current = store.opened(spark)
    version, run = current + 1, f"r{uuid.uuid4().hex}"
    fresh_path = store.version_path(version, "batch")
    overwrite_parquet(discount_counts(lineitem), fresh_path)
    fresh = spark.read.parquet(fresh_path)
    touched = fresh.select(store.block().alias("block")).distinct()
    before = store.blocks(spark, current)
    stored = before.join(touched, "block", "left_semi").select("block", "run")

    counts = fresh.unionByName(store.read(spark, "state", stored, fresh))
    store.write("state", counts.groupBy("l_orderkey", "discount").agg(*[F.sum(c).alias(c) for c in ADDITIVE]), run)

    orders = keyed(fresh.select("l_orderkey"), ["l_orderkey"]).select(KEY).distinct()
    written = touched.select("block", F.lit(run).alias("run"))
    changed = keyed(store.read(spark, "state", written, fresh), ["l_orderkey"]).join(orders, KEY, "left_semi").drop(KEY)
    layout = spark.createDataFrame([], layout_schema(store.mart))
    kept = keyed(store.read(spark, "report", stored, layout), ["l_orderkey"]).join(orders, KEY, "left_anti").drop(KEY)
    store.write("report", kept.unionByName(report_from_counts(changed)), run)

    listed = before.join(touched, "block", "left_anti").select("block", "run").unionByName(written)
    overwrite_parquet(listed.select(F.lit(version).cast("long").alias("version"), "block", "run"), store.version_path(version, "blocks"))
    store.record(spark, version, batch_id)
    return store.publish(spark, version)
