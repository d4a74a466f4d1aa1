"""Structured Streaming front end for the incrementally kept marts.

A file source reads newly arrived Parquet files of a source table under the
table's declared columns.  Each micro-batch is merged into the mart's store
with ``foreachBatch``; the stream's checkpoint records which files belong to
which batch, and the store's merge log records which batches were merged, so
a batch replayed after a restart is counted once.  Batches are logged by the
names of their files.  Nothing is dropped for arriving late: the merge adds
each row to its own group whatever its date.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.reader import declared_schema, typed_frame
from martwright.streaming.incremental import MartStore, merge_orders_batch
from martwright.streaming.lines import merge_lineitems_batch
from martwright.streaming.ranges import merge_offers_batch

# The source table each incrementally kept mart streams from.
STREAMED_TABLE = {"orders": "orders", "lineitems": "lineitem", "parts": "partsupp"}

# Every merge writes a version, reads the lookups and publishes, however few rows it
# adds, so files that wait together are merged together.  Their names pass through the
# driver, which bounds how many.
FILES_PER_BATCH = 1000


def _merger(
    spark: SparkSession, store: MartStore, lookups: dict[str, DataFrame]
) -> Callable[[str | list[str], DataFrame], DataFrame]:
    if store.mart == "orders":
        return lambda batch_id, rows: merge_orders_batch(
            spark, store, batch_id, typed_frame(rows, "orders"), lookups["customer"], lookups["nation"]
        )
    if store.mart == "lineitems":
        return lambda batch_id, rows: merge_lineitems_batch(spark, store, batch_id, typed_frame(rows, "lineitem"))
    if store.mart == "parts":
        fixed = [lookups[name] for name in ("part", "supplier", "nation")]
        return lambda batch_id, rows: merge_offers_batch(spark, store, batch_id, typed_frame(rows, "partsupp"), *fixed)
    raise ValueError(f"mart {store.mart!r} is not kept incrementally")


def file_key(path: str) -> str:
    """One spelling per file (``file:/x`` and ``file:///x`` name the same file)."""
    parts = urlparse(path)
    return f"{parts.scheme}://{parts.netloc}{parts.path}" if parts.scheme else parts.path


def _stream_location(spark: SparkSession, source_path: str) -> tuple[str, str | None]:
    """A file source watches a folder.  A table stored as one file is watched
    through its parent folder, filtered to that file's name."""
    files = spark.read.parquet(source_path).inputFiles()
    stripped = source_path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(stripped.split("://")[-1]):
        parent, _, name = stripped.rpartition("/")
        return parent, name
    return source_path, None


def read_stream(spark: SparkSession, source_path: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The files of a source table as a stream, oldest first, under the table's declared columns."""
    folder, name_filter = _stream_location(spark, source_path)
    reader = spark.readStream.schema(declared_schema(table)).option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def start_mart_stream(
    spark: SparkSession,
    source_path: str,
    store: MartStore,
    checkpoint: str,
    lookups: dict[str, DataFrame] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the files under ``source_path`` into ``store``'s mart.

    ``lookups`` holds the fixed tables the mart joins (``customer`` and
    ``nation`` for the orders mart).  With ``available_now`` the query processes
    every file present and stops; otherwise it keeps running and picks up new
    files as they land.
    """
    merge = _merger(spark, store, lookups or {})
    rows = read_stream(spark, source_path, STREAMED_TABLE[store.mart], files_per_batch)
    rows = rows.withColumn("__file", F.col("_metadata.file_path"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch is logged by the files it holds (at most ``files_per_batch``),
        # so a file merged once, by a stream or by ``merge_files``, is never
        # merged again, even if the stream's checkpoint is lost; rows of files
        # merged before are dropped from the batch.
        raw = [r["__file"] for r in batch.select("__file").distinct().collect()]
        done = store.merged_batches(spark, [file_key(f) for f in raw]) if raw else set()
        new = [f for f in raw if file_key(f) not in done]
        if new:
            rows = batch.where(F.col("__file").isin(new)).drop("__file")
            merge(sorted(file_key(f) for f in new), rows)
        else:
            # The stop before this restart may have come between log and table.
            store.publish_latest(spark)

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_files(
    spark: SparkSession, source_path: str, store: MartStore, lookups: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Merge the files of the table at ``source_path`` that the store has not merged yet.

    All new files form one batch and are logged by name, so rerunning after more
    files arrive (or after a failure) merges only what is missing, and a rerun
    with nothing new changes nothing.  Returns the published mart.
    """
    merged = merge_new_files(spark, source_path, store, _merger(spark, store, lookups or {}))
    return store.publish_latest(spark) if merged is None else merged


def merge_new_files(
    spark: SparkSession, source_path: str, store: MartStore, merge: Callable[[list[str], DataFrame], DataFrame]
) -> DataFrame | None:
    """Call ``merge`` with the names and rows of the files that the store's log lacks; None if there are none."""
    rows = spark.read.parquet(source_path)
    # Spelt as ``file_key`` spells it.
    file = F.regexp_replace("_metadata.file_path", "^(\\w+):/(?!/)", "$1:///")
    # Only the names of files that are new reach the driver.
    found = rows.select(file.alias("batch")).distinct().join(store.log(spark), "batch", "left_anti").collect()
    new = sorted(r["batch"] for r in found)
    return merge(new, rows.where(file.isin(new))) if new else None
