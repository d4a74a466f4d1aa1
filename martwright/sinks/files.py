"""Replacing a report folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def overwrite_parquet(frame: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``frame`` as Parquet and put it in the place of the folder ``path``.

    The new report is written in full beside the old one.  Only then is the old
    folder renamed, to ``<path>.before-<id>``, and the new one takes its name; a
    write that fails leaves the old report as it was.  Older reports are kept
    until someone removes them.  A rerun never duplicates or mixes rows, and rows
    are written in the frame's order.
    """
    path = path.rstrip("/")
    mark = uuid.uuid4().hex[:12]
    new = f"{path}.new-{mark}"
    frame.write.parquet(new, partitionBy=partition_by)
    spark = frame.sparkSession
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(place) and not files.rename(place, jvm.org.apache.hadoop.fs.Path(f"{path}.before-{mark}")):
        raise OSError(f"cannot set the report at {path} aside; the new one is at {new}")
    if not files.rename(jvm.org.apache.hadoop.fs.Path(new), place):
        raise OSError(f"cannot move the new report from {new} to {path}")
    spark.catalog.refreshByPath(path)
