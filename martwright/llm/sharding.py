"""A global shuffle of records into training shards, in two passes.

The first pass scatters records by a seeded hash into buckets that fit in memory.
The second shuffles each bucket by Fisher and Yates' method.  Bucket after bucket,
the shuffled records form one random order of the whole table, and consecutive
records of it go to consecutive shards.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fisher_yates(rows: int, seed: int) -> np.ndarray:
    """A random order of ``range(rows)``: each place swaps with one up to it, from the last down."""
    order = list(range(rows))
    chosen = (np.random.default_rng(seed).random(rows) * np.arange(1, rows + 1)).astype(np.int64).tolist()
    for place in range(rows - 1, 0, -1):
        other = chosen[place]
        order[place], order[other] = order[other], order[place]
    return np.array(order, np.int64)


def shuffle_into_shards(
    docs: DataFrame, size: Column, shards: int = 24, seed: int = 7, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Every row of ``docs`` as ``record``, with its ``shard`` and its ``slot`` there.

    Row counts of the shards differ by at most one, and slots run from 0 without
    gaps.  ``size`` is the size of a row in bytes; buckets hold about
    ``bucket_bytes``, also where many rows lack or share an id.  The order depends
    on ids, texts and the seed alone, so a task that runs again deals its rows as
    before.  Rows keep all their columns, nulls included.
    """
    total = docs.select(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets))
    counts = docs.groupBy(bucket.alias("bucket")).count()
    # One row per bucket: a running total over them places every bucket in the global order.
    offsets = counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("offset"))
    dealt = docs.select(F.struct("*").alias("record"), bucket.alias("bucket")).join(offsets, "bucket")
    schema = T.StructType([T.StructField("record", docs.schema), T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle(rows: pa.Table) -> pa.Table:
        record = rows.column("record").combine_chunks()
        ids, texts = record.field("doc_id").to_pylist(), record.field("text")
        ties = [zlib.crc32(t.as_buffer() or b"") if t.is_valid else -1 for t in texts]
        canonical = np.array(sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, ties[i])), np.int64)
        order = canonical[fisher_yates(len(ids), seed + rows.column("bucket")[0].as_py())]
        place = rows.column("offset")[0].as_py() + np.arange(len(ids))
        return pa.table(
            {
                "record": record.take(pa.array(order)),
                "shard": pa.array(place % shards, pa.int32()),
                "slot": pa.array(place // shards, pa.int64()),
            }
        )

    return dealt.groupBy("bucket").applyInArrow(shuffle, schema)


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write the records below ``path``, one folder per shard, each with its slots, and read them back.

    A task writes a file to every shard: let a task's share of the data, and with it the
    files, grow with the number of shards.
    """
    shuffled.write.partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path).select(shuffled.columns)
