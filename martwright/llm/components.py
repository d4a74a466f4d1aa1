"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of node numbers, ``a`` and ``b``, in any direction
    and with repeats.  Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node that it sees, until the graph consists of
    stars.  A node with many neighbours costs one partial minimum per task and a
    join that can be split.  Rounds grow with the logarithm of the longest path.

    All joins are merge joins: stored links compress so well that Spark, going by the
    size of their files, would broadcast millions of them.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.select("high", "low").unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
        large = both.join(least.hint("merge"), "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.where("high <> low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(least.hint("merge"), "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high <> low")
            .distinct()
        )
        edges = stored(small, "links")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
