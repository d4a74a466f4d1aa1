"""Exact nearest vectors by inner product, selected through histograms of scores.

For every query all scores are counted into a histogram, over all vectors.  The bin
that holds the k-th highest score becomes the range of the next, finer histogram,
until a bin is one score wide.  Then only scores from there up are kept, and ties
at the k-th score go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024
QUERY_ROWS = 4096
SCORES_AT_ONCE = 1 << 21


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: every component times 256, rounded down.

    Vectors that are null, have no id, or hold a null or an unbounded component are left out.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * 256).cast("double")).alias("vector")
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_scores(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles; a shorter
    vector counts as filled up with zeros), and ``queries`` tells which rows are
    queries.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller id, and a query with fewer than ``k`` partners gets them all.
    Rows with the id of the query are not its partners.  An id that comes several times
    is asked once, with the lowest of its vectors, and each of its rows is a partner of
    other queries.  An empty table gives no rows.

    Queries are taken in blocks of bounded size, each against all vectors.
    """
    shape = vectors.select(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count_if(queries)
    ).first()
    width, most = shape[0] or 0, int(shape[1] or 0) + 1
    if width * most >= 1 << 53:
        raise ValueError("components are too large for exact scores")
    blocks = max(1, -(-shape[2] // QUERY_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_top_of_block(vectors, vectors.where(queries & (block == b)), width, most, k) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _top_of_block(vectors: DataFrame, queries: DataFrame, width: int, most: int, k: int) -> DataFrame:
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).toPandas()
    ids, matrix = asked["vec_id"].to_numpy(), _matrix(asked["vector"], width).T.copy()
    context = vectors.sparkSession.sparkContext
    low = np.full(len(ids), -most, np.int64)
    wanted = np.full(len(ids), k, np.int64)
    step = 2 * most + 1

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vector ids and their scores with every query; a query's own row scores below all."""
        own, by = shared.value
        rows = max(1, SCORES_AT_ONCE // max(1, len(own)))
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at : at + rows]
                numbers = part["vec_id"].to_numpy()
                scores = (_matrix(part["vector"], width) @ by).astype(np.int64)
                scores[numbers[:, None] == own[None, :]] = -most - 1
                yield numbers, scores

    shared = context.broadcast((ids, matrix))
    while step > 1:
        span, step = step, math.ceil(step / BINS)
        ranges = context.broadcast((low, wanted))

        def count(frames: Iterator[pd.DataFrame], span: int = span, step: int = step, ranges=ranges) -> Iterator[pd.DataFrame]:
            low, wanted = ranges.value
            for _, scores in scored(frames):
                bins = np.where((scores >= low) & (scores < low + span), (scores - low) // step, -1)
                # Only bins down to the one with this part's own k-th score can hold the k-th of all.
                top = min(k, len(bins))
                floor = np.partition(bins, len(bins) - top, axis=0)[len(bins) - top]
                row, query = np.nonzero((bins >= floor) & (bins >= 0))
                keys, counts = np.unique(query * BINS + bins[row, query], return_counts=True)
                yield pd.DataFrame({"query": keys // BINS, "bin": keys % BINS, "n": counts})

        counts = vectors.mapInPandas(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        need = pd.DataFrame({"query": np.arange(len(ids)), "wanted": wanted})
        reached = (
            counts.withColumn("above", above)
            .join(F.broadcast(vectors.sparkSession.createDataFrame(need, "query long, wanted long")), "query")
            .where(F.col("above") >= F.col("wanted"))
            .groupBy("query")
            .agg(F.max_by(F.struct("bin", "n", "above"), "bin").alias("at"))
            .select("query", "at.*")
            .toPandas()
        )
        # A query with fewer partners than wanted keeps the bottom of its range.
        hit = reached["query"].to_numpy(np.int64)
        low, wanted = low.copy(), wanted.copy()
        low[hit] += reached["bin"].to_numpy(np.int64) * step
        wanted[hit] -= (reached["above"] - reached["n"]).to_numpy(np.int64)
    last = context.broadcast((low, wanted))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, wanted = last.value
        for numbers, scores in scored(frames):
            order = np.argsort(numbers, kind="stable")
            numbers, scores = numbers[order], scores[order]
            tied = scores == low
            # Of the ties, the first ones by id are enough.
            row, query = np.nonzero((scores > low) | tied & (np.cumsum(tied, axis=0) <= wanted))
            yield pd.DataFrame({"query_id": shared.value[0][query], "vec_id": numbers[row], "score": scores[row, query]})

    return vectors.mapInPandas(keep, "query_id long, vec_id long, score long")
