"""Keeping a mart current by merging batches of new source rows.

A mart's state is a set of additive partial measures, so a new batch only adds
to the groups it touches.  The orders mart keeps, per report group, order and priced
counts, the price total in cents, the least and greatest price and the status counts.
Its groups are few, so a merge copies those it does not touch.  Stores that grow with
the data write only what a batch touches: see ``ranges`` for the parts mart and
``lines`` for the lineitems mart.

Every merge writes a new version of the state and of the report below the
store's root, then appends ``(version, batch)`` to the store's merge log, then
republishes the mart's table over the new report.  A merge that stops midway
leaves an unlogged version that the next merge overwrites; a batch already in
the log is skipped, so merging it again changes nothing.  The root must be on
storage every executor and a restarted driver can reach, and one store takes
one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martwright.operators.sorting import sort_nulls_first
from martwright.plans.layouts import LAYOUTS, SORT_KEYS, layout_schema
from martwright.plans.marts import (
    ORDER_GROUP,
    combine_order_partials,
    orders_from_partials,
    orders_partials,
)
from martwright.sinks.catalog import publish_table
from martwright.sinks.files import overwrite_parquet

KEY = "__key"
# Merge logs this process has already made sure exist.
_OPENED_LOGS: set[str] = set()
LOG_SCHEMA = StructType([StructField("version", LongType(), False), StructField("batch", StringType(), False)])


def keyed(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Add one non-NULL struct key so that NULL key parts join as equal."""
    return frame.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))


@dataclass(frozen=True)
class MartStore:
    """Versioned state, report and merge log of one incrementally kept mart."""

    root: str
    database: str
    mart: str

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_merged"

    def version_path(self, version: int, part: str) -> str:
        return f"{self.root.rstrip('/')}/v{version:08d}/{part}"

    def log(self, spark: SparkSession) -> DataFrame:
        if self.log_path not in _OPENED_LOGS:
            # An empty append creates the log folder without adding rows, so
            # the first read of a new store finds a (possibly empty) log.
            spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.log_path)
            _OPENED_LOGS.add(self.log_path)
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def latest(self, spark: SparkSession) -> int | None:
        row = self.log(spark).agg(F.max("version").alias("v")).collect()[0]
        return row["v"]

    def merged_batches(self, spark: SparkSession, candidates: list[str]) -> set[str]:
        """Which of ``candidates`` (batch names, such as file paths) are in the log."""
        wanted = spark.createDataFrame([(c,) for c in candidates], "batch string")
        return {r["batch"] for r in self.log(spark).join(wanted, "batch", "left_semi").select("batch").collect()}

    def record(self, spark: SparkSession, version: int, batches: str | list[str]) -> None:
        """Log that ``version`` merged ``batches``; one small append after the data is written."""
        names = [batches] if isinstance(batches, str) else list(batches)
        rows = [(version, name) for name in names]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def publish(self, spark: SparkSession, version: int) -> DataFrame:
        names, types = LAYOUTS[self.mart]
        return publish_table(spark, self.database, self.mart, self.version_path(version, "report"), names, types)

    def publish_latest(self, spark: SparkSession) -> DataFrame:
        """Publish the last complete version; an empty report if nothing was merged yet."""
        version = self.latest(spark)
        if version is None:
            version = 0
            overwrite_parquet(spark.createDataFrame([], layout_schema(self.mart)), self.version_path(version, "report"))
        return self.publish(spark, version)

    def report(self, spark: SparkSession) -> DataFrame | None:
        version = self.latest(spark)
        return None if version is None else spark.read.parquet(self.version_path(version, "report"))


def already_merged(spark: SparkSession, store: MartStore, batch_id: str | list[str]) -> bool:
    """Whether the batch is in the log; one of which only some names are there is refused."""
    names = [batch_id] if isinstance(batch_id, str) else list(batch_id)
    known = store.merged_batches(spark, names) if names else set()
    if known and known != set(names):
        raise ValueError(f"merged before: {sorted(known)}; merge only the rest of the batch")
    return bool(known)


def merge_orders_batch(
    spark: SparkSession,
    store: MartStore,
    batch_id: str | list[str],
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Merge one batch of order rows into the stored orders mart and republish it.

    ``batch_id`` names the batch (or the files it consists of) in the merge log;
    a batch already logged is not merged again.
    """
    current = store.latest(spark)
    if already_merged(spark, store, batch_id):
        return store.publish(spark, current)
    fresh = keyed(orders_partials(orders, customer, nation), ORDER_GROUP)
    touched = fresh.select(KEY)
    if current is None:
        state = fresh
        report = orders_from_partials(fresh)
    else:
        old_state = keyed(spark.read.parquet(store.version_path(current, "state")), ORDER_GROUP)
        changed = (
            old_state.join(touched, KEY, "left_semi")
            .unionByName(fresh)
            .groupBy(KEY)
            .agg(*combine_order_partials())
            .select(*[F.col(f"{KEY}.{k}").alias(k) for k in ORDER_GROUP], KEY, *_partial_columns())
        )
        state = old_state.join(touched, KEY, "left_anti").unionByName(changed)
        old_report = keyed(spark.read.parquet(store.version_path(current, "report")), ORDER_GROUP)
        report = old_report.join(touched, KEY, "left_anti").drop(KEY).unionByName(orders_from_partials(changed))
    version = (current or 0) + 1
    overwrite_parquet(state.drop(KEY), store.version_path(version, "state"))
    names = LAYOUTS["orders"][0]
    overwrite_parquet(sort_nulls_first(report.select(*names), SORT_KEYS["orders"]), store.version_path(version, "report"))
    store.record(spark, version, batch_id)
    return store.publish(spark, version)


def _partial_columns() -> list[str]:
    return ["orders", "price_cents", "priced", "min_price", "max_price", "status_f", "status_o", "status_p"]
