"""Passing on each order line of the arrival stream once, although the feed sends some again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sinks.files import overwrite_parquet

# A line that comes again after a longer silence than this is passed on again.
MEMORY_SECONDS = 90 * 86_400

ARRIVAL = "la_arrivalkey long, la_orderkey long, la_linenumber int, la_arrived_at long"
LINE = ["la_orderkey", "la_linenumber"]


def start_unique_arrivals(
    arrivals: DataFrame, root: str, memory_seconds: int = MEMORY_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Pass on the arrivals of a stream that repeat none of the ``memory_seconds`` before them.

    The stream comes in the order of ``la_arrived_at``; of equal times the smaller
    ``la_arrivalkey`` came first.  Any arrival of a line, passed on or not, renews its
    memory.  ``unique_arrivals`` reads what was passed on.

    Every batch writes its arrivals and the memory after it to a folder named by its
    number.  After a stop the checkpoint gives the same batch the same number, so it
    replaces its own folder and starts from the memory before it.  The memory holds one
    row per line of the last ``memory_seconds`` and is read and written once per batch:
    let a batch cover hours, not seconds.  (State kept by Spark per line needs a Python
    call for each, which took milliseconds a line.)
    """
    root = root.rstrip("/")

    def each_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], ARRIVAL)
        if number > 0:
            before = spark.read.schema(ARRIVAL).parquet(f"{root}/batch-{number - 1:08d}/memory")
        # What is remembered has no arrival key and so comes first.
        known = before.unionByName(batch.select(before.columns))
        order = Window.partitionBy(*LINE).orderBy("la_arrived_at", F.col("la_arrivalkey").asc_nulls_first())
        silence = F.col("la_arrived_at") - F.lag("la_arrived_at").over(order)
        passed = known.withColumn("silence", silence).where("la_arrivalkey is not null")
        passed = passed.where(F.col("silence").isNull() | (F.col("silence") > memory_seconds)).drop("silence")
        overwrite_parquet(passed, f"{root}/batch-{number:08d}/arrivals")

        newest = known.agg(F.max("la_arrived_at")).first()[0] or 0
        last = known.groupBy(*LINE).agg(F.max("la_arrived_at").alias("la_arrived_at")).where(F.col("la_arrived_at") >= newest - memory_seconds)
        memory = last.select(F.lit(None).cast("long").alias("la_arrivalkey"), *LINE, "la_arrived_at")
        overwrite_parquet(memory, f"{root}/batch-{number:08d}/memory")

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def unique_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """All arrivals that the stream below ``root`` has passed on."""
    return spark.read.schema(ARRIVAL).parquet(f"{root.rstrip('/')}/batch-*/arrivals")
