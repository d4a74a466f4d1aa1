"""What changed: between two versions of a report, and in the sources since a mart was built."""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martwright.plans.layouts import MART_NAMES
from martwright.plans.marts import MART_INPUTS
from martwright.plans.refresh import Target, refresh_from_tables
from martwright.sinks.catalog import table_property
from martwright.sources.reader import SourceRoot, as_root, read_sources
from martwright.sources.schemas import SOURCE_TABLES

CONTENT_PROPERTY = "martwright.source_content"


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """One row: the rows of two versions of a report, and how many were added, removed and changed.

    Rows are matched by ``keys``, which are unique in each version; null equals null.
    Doubles within a relative ``tolerance`` are equal.
    """

    def side(frame: DataFrame, name: str) -> DataFrame:
        rest = F.struct(*(c for c in frame.columns if c not in keys))
        return frame.select(F.struct(*keys).alias("key"), rest.alias(name))

    def differs(column: str, kind) -> Column:
        old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
        if isinstance(kind, DoubleType):
            near = F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new))
            return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))
        return ~old.eqNullSafe(new)

    both = side(before, "old").join(side(after, "new"), "key", "full")
    is_old, is_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    changed = [differs(f.name, f.dataType) for f in before.schema.fields if f.name not in keys]
    return both.agg(
        F.count_if(is_old).alias("rows_before"),
        F.count_if(is_new).alias("rows_after"),
        F.count_if(~is_old).alias("added_rows"),
        F.count_if(~is_new).alias("removed_rows"),
        F.count_if(is_old & is_new & reduce(Column.__or__, changed, F.lit(False))).alias("changed_rows"),
    )


def content_of(table: DataFrame) -> tuple[str, int]:
    """A fingerprint of all rows of a table, and their number.

    It is the sum of two hashes of every row, so neither the order of rows nor the
    layout of files matters, while repeated rows count each time.  All columns take
    part; a null differs from an empty text.
    """
    values = [part for name in sorted(table.columns) for part in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (0, 1)]
    rows, *digests = table.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.sha256(f"{sorted(table.columns)}|{rows}|{digests}".encode()).hexdigest(), rows


def content_properties(tables: dict[str, DataFrame], marts: list[str] | None = None) -> dict[str, dict[str, str]]:
    """Per mart, the contents of its sources as a table property; each source is read once."""
    found = {name: content_of(table) for name, table in tables.items()}
    return {m: {CONTENT_PROPERTY: json.dumps({t: found[t] for t in MART_INPUTS[m]})} for m in marts or MART_NAMES}


def refresh_with_contents(spark: SparkSession, source: str | SourceRoot, target: Target) -> list[tuple[str, int | None, str]]:
    """Publish all marts and store with each the contents of the sources it was built from."""
    contents = content_properties(all_columns(spark, source))
    return refresh_from_tables(spark, read_sources(spark, source, SOURCE_TABLES), target, properties=contents)


def all_columns(spark: SparkSession, source: str | SourceRoot) -> dict[str, DataFrame]:
    """Every source table as it is stored."""
    return {table: spark.read.parquet(as_root(source).path(table)) for table in SOURCE_TABLES}


FRESHNESS = "mart string, source_table string, built_fingerprint string, built_rows long, current_rows long, changed boolean, mart_stale boolean"


def mart_freshness(spark: SparkSession, target: Target, tables: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """For each published mart and source, what the mart was built from and whether that has changed.

    ``tables`` are the sources as they are now, with all columns.  A mart is stale if any
    of its sources changed.  Marts published without their sources' contents, or not at
    all, count as stale, with null for what is not known.  Nothing is written.
    """
    now = {name: content_of(table) for name, table in tables.items()}
    rows = []
    for mart in MART_NAMES:
        built = json.loads(table_property(spark, target.database, mart, CONTENT_PROPERTY) or "{}")
        known = {t: tuple(built.get(t, (None, None))) for t in MART_INPUTS[mart]}
        stale = any(known[t] != now[t] for t in known)
        rows += [(mart, f"{prefix}{t}", *known[t], now[t][1], known[t] != now[t], stale) for t in known]
    return spark.createDataFrame(rows, FRESHNESS)
