"""Reading the corpus tables, and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import scratch_folder

# Rows of (key, flag) size that fit a broadcast with room to spare.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written below the cluster's checkpoint folder and read back.

    This ends its lineage: a lost executor costs a read, not a recomputation.
    """
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a narrow frame of at most ``rows`` rows; join others by shuffle."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``_row`` with ``_text`` as text, and the number of its characters."""
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*(new.get(c, F.col("_row").getField(c)).alias(c) for c in columns))
