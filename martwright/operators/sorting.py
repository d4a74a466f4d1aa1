"""Global ordering of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_nulls_first(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Globally sort ascending on ``keys``, NULL before any value.

    Spark range-partitions on the keys (sampling the boundaries), then sorts
    each partition, so reading the partitions in order yields the total order.
    Strings compare by their UTF-8 bytes.  To let a key that holds a large share
    of the rows spread over several partitions, pass extra tie-breaking columns
    at the end of ``keys``.
    """
    return frame.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
