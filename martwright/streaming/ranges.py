"""Keeping the part supply report current by rewriting only what a batch of offers touches.

The state says how often each value of each measure occurs in each report group; all
statistics and both exact medians follow from it.  It is cut into ranges by a hash of
the group.  A merge reads and writes the ranges that the batch's groups fall into, in a
folder of its own version; the files of all other ranges stay where earlier versions
put them.  Each version lists which version wrote each range.  As with the other
incrementally kept marts, a version counts only once the merge log has it.

A merge marks the rows of groups that its batch touches while it writes them.  The report
rows of these groups then need no join of the whole state with the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.quantiles import COPIES, GROUP, VALUE
from martwright.operators.sorting import sort_nulls_first
from martwright.plans.layouts import LAYOUTS, SORT_KEYS
from martwright.plans.marts import PARTS_GROUP, offer_value_counts, parts_from_counts
from martwright.sinks.files import overwrite_parquet
from martwright.sinks.versions import point_table_at
from martwright.streaming.incremental import MartStore, already_merged

INDEX = "version long, range int"
TOUCHED = "__touched"


@dataclass(frozen=True)
class RangedStore(MartStore):
    """A store whose state is kept in ``ranges`` parts, each written only when touched."""

    ranges: int = 32

    def publish(self, spark: SparkSession, version: int) -> DataFrame:
        names, types = LAYOUTS[self.mart]
        return point_table_at(spark, self.database, self.mart, self.version_path(version, "report"), names, types)

    def range_of(self, group: str) -> Column:
        return F.pmod(F.hash(group), F.lit(self.ranges))

    def written(self, spark: SparkSession, version: int | None) -> dict[int, int]:
        """Which version wrote each range that has state as of ``version``."""
        if version is None:
            return {}
        rows = spark.read.schema(INDEX).parquet(self.version_path(version, "ranges")).collect()
        return {r["range"]: r["version"] for r in rows}


def merge_offers_batch(
    spark: SparkSession,
    store: RangedStore,
    batch_id: str | list[str],
    partsupp: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Merge one batch of offers into the stored parts mart and republish it.

    Report rows of groups that the batch touches are computed anew, others are carried
    over.  A batch already in the merge log changes nothing.
    """
    current = store.latest(spark)
    if already_merged(spark, store, batch_id):
        return store.publish(spark, current)
    version = (current or 0) + 1
    group = f"{GROUP}.g"
    fresh_path = store.version_path(version, "batch")
    overwrite_parquet(offer_value_counts(partsupp, part, supplier, nation), fresh_path)
    fresh = spark.read.parquet(fresh_path)
    touched = [r["range"] for r in fresh.select(store.range_of(group).alias("range")).distinct().collect()]
    written = store.written(spark, current)
    folders = [f"{store.version_path(written[r], 'state')}/range={r}" for r in touched if r in written]
    both = fresh.withColumn(TOUCHED, F.lit(True))
    if folders:
        kept = spark.read.schema(fresh.schema).parquet(*folders)
        both = both.unionByName(kept.withColumn(TOUCHED, F.lit(False)))
    state = (
        both.groupBy(GROUP, VALUE)
        .agg(F.sum(COPIES).alias(COPIES), F.max(TOUCHED).alias(TOUCHED))
        .withColumn("range", store.range_of(group))
        .repartition("range")
        .withColumn(TOUCHED, F.max(TOUCHED).over(Window.partitionBy("range", group)))
    )
    state_path = store.version_path(version, "state")
    overwrite_parquet(state, state_path, ["range"])

    counts = spark.read.schema(state.schema).parquet(state_path).where(TOUCHED).drop("range", TOUCHED)
    report = parts_from_counts(counts)
    if current:
        old = spark.read.parquet(store.version_path(current, "report"))
        groups = fresh.where(F.col(f"{GROUP}.m") == "offer").select(F.col(group).alias("__g"))
        report = old.join(groups, F.struct(*PARTS_GROUP) == F.col("__g"), "left_anti").unionByName(report)
    names = LAYOUTS["parts"][0]
    overwrite_parquet(sort_nulls_first(report.select(*names), SORT_KEYS["parts"]), store.version_path(version, "report"))
    written |= dict.fromkeys(touched, version)
    index = spark.createDataFrame([(v, r) for r, v in written.items()], INDEX)
    overwrite_parquet(index.coalesce(1), store.version_path(version, "ranges"))
    store.record(spark, version, batch_id)
    return store.publish(spark, version)
