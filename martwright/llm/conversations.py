"""A trie over conversations: which openings they share, and what sharing them saves.

Turns are named by 128-bit hashes, so texts are read once and never shuffled.  The
name of a node is the combined hash of the turns that lead to it.  The trie is cut
into shards below the nodes that hold too many turns for one task: a shard is the
subtree of the highest node that fits.  Each shard is packed into a double array
(BASE and CHECK) over dense turn numbers and walked there.  The few nodes above the
shards are shared by many of them; their figures are merged with Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tables import broadcast_if_small, stored

# Turns, counted along distinct conversations, that one shard may hold.
SHARD_TURNS = 1 << 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Every turn as ``conv_id``, ``place`` (from 1), its name ``k1``, ``k2`` and ``n_bytes`` of UTF-8.

    Turns are ordered by ``turn``, null first; those that share one by role and text (by
    name, if the first 32 characters are equal).  A null role or text counts as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("lead"),
        F.xxhash64(role, text).alias("k1"),
        F.xxhash64(F.lit("second"), role, text).alias("k2"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "lead", "k1", "k2")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "k1", "k2", "n_bytes")


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, from the root (place 0) on.

    ``p1``, ``p2`` name the node, ``q1``, ``q2`` its parent (null for the root), and
    ``length`` is the number of turns of the conversation.
    """
    start = members.select("conv_id", F.lit(0).cast("long").alias("place"), *(F.lit(0).cast("long").alias(c) for c in ("k1", "k2", "n_bytes")))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("place")
    rows = start.unionByName(turns.where("place > 0")).withColumn("place", (F.row_number().over(order) - 1).cast("long"))
    deep = F.col("place") > 0
    for n in "12":
        rows = rows.withColumn(f"x{n}", F.when(deep, F.xxhash64("place", f"k{n}")).otherwise(0))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *(F.bit_xor(f"x{n}").over(so_far).alias(f"p{n}") for n in "12"), (F.count("*").over(whole) - 1).alias("length"))
    parents = [F.when(deep, F.col(f"p{n}").bitwiseXOR(F.col(f"x{n}"))).alias(f"q{n}") for n in "12"]
    return rows.select("conv_id", "place", "k1", "k2", "n_bytes", "p1", "p2", *parents, "length")


def _equal_conversations(ends: DataFrame) -> DataFrame:
    """One row per distinct conversation: its smallest ``conv_id``, ``copies`` and the digest of all their ids.

    The ids of a group pass through the digest in order, one by one, so a group may
    be of any size.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, copies, digest = None, 0, 0, None
        for batch in batches:
            done = []
            for conv, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if own != name:
                    if digest:
                        done.append((first, copies, digest.hexdigest()))
                    name, first, copies, digest = own, conv, 1, hashlib.sha256(str(conv).encode())
                else:
                    copies += 1
                    digest.update(f",{conv}".encode())
            yield group_rows(done)
        if digest:
            yield group_rows([(first, copies, digest.hexdigest())])

    def group_rows(done: list) -> pa.RecordBatch:
        first, copies, digests = zip(*done) if done else ((), (), ())
        arrays = [pa.array(first, pa.int64()), pa.array(copies, pa.int64()), pa.array(digests, pa.string())]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "copies", "ends"])

    ordered = ends.select("conv_id", "p1", "p2").repartition("p1", "p2").sortWithinPartitions("p1", "p2", "conv_id")
    return ordered.mapInArrow(scan, "conv_id long, copies long, ends string")


class DoubleArray:
    """A trie in two arrays: the child of ``node`` by ``symbol`` is ``base[node] + symbol`` if ``check`` there is ``node``."""

    def __init__(self, nodes: int, symbols: int):
        self.base = np.zeros(nodes + symbols + 2, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[0] = 0  # the root takes place 0
        self.free = 1  # no place before this one is free

    def child(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.base[nodes] + symbols

    def add(self, nodes: np.ndarray, symbols: np.ndarray) -> None:
        """Give each node its children; the pairs are distinct and in order, and no node has had children before."""
        owners, first, count = np.unique(nodes, return_index=True, return_counts=True)
        for at in np.flatnonzero(count > 1):
            own = symbols[first[at] : first[at] + count[at]]
            places = self._room(own)
            self.check[places] = owners[at]
            self.base[owners[at]] = places[0] - own[0]
        # Only children fit anywhere.
        single = np.flatnonzero(count == 1)
        self._grow(self.free + np.count_nonzero(self.check[self.free :] >= 0) + len(single))
        places = self.free + np.flatnonzero(self.check[self.free :] < 0)[: len(single)]
        self.check[places] = owners[single]
        self.base[owners[single]] = places - symbols[first[single]]
        taken = np.flatnonzero(self.check[self.free :] < 0)
        self.free = self.free + int(taken[0]) if len(taken) else len(self.check)

    def _room(self, symbols: np.ndarray) -> np.ndarray:
        """The first free places at the distances of these symbols; after some tries, those behind all others."""
        span = symbols - symbols[0]
        self._grow(self.free + int(span[-1]) + 65)
        for place in self.free + np.flatnonzero(self.check[self.free :] < 0)[:64]:
            if place + span[-1] < len(self.check) and (self.check[place + span] < 0).all():
                return place + span
        behind = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self._grow(behind + int(span[-1]) + 1)
        return behind + span

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of some shards, from the paths of distinct conversations below the shards' tops.

    All shards of one call hang below one root of no meaning, kept apart by the names
    of their tops.  ``top`` tells the tops, which carry the names ``q1``, ``q2`` of
    their parents in the whole trie, if they have one.
    """
    rows = rows.sort_values(["conv_id", "place"], kind="stable", ignore_index=True)
    conv = rows["conv_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    sequence = np.cumsum(np.r_[False, conv[1:] != conv[:-1]])
    step = np.arange(len(rows)) - starts[sequence]
    top = step == 0
    names = pd.DataFrame({"top": top, **{f"k{n}": np.where(top, rows[f"p{n}"], rows[f"k{n}"]) for n in "12"}})
    by_step = np.argsort(step, kind="stable")
    # Numbered as they first occur, level by level, so that siblings mostly have neighbouring numbers.
    symbols = np.empty(len(rows), np.int64)
    symbols[by_step] = names.iloc[by_step].groupby(["top", "k1", "k2"], sort=False).ngroup().to_numpy()
    width = int(symbols.max()) + 1
    ends = np.searchsorted(step[by_step], np.arange(step.max() + 2))

    trie = DoubleArray(len(rows), width)
    at = np.zeros(len(starts), np.int64)  # where each conversation stands
    node = np.empty(len(rows), np.int64)
    levels = []
    for a, b in zip(ends[:-1], ends[1:]):
        now = by_step[a:b]
        pairs = np.unique(at[sequence[now]] * width + symbols[now])
        trie.add(pairs // width, pairs % width)
        at[sequence[now]] = node[now] = trie.child(at[sequence[now]], symbols[now])
        levels.append(trie.child(pairs // width, pairs % width))

    size = len(trie.check)
    n_convs, children, leaves, saved, n_bytes, depth = (np.zeros(size, np.int64) for _ in range(6))
    least = np.full(size, np.iinfo(np.int64).max)
    row = np.zeros(size, np.int64)
    np.add.at(n_convs, node, rows["copies"].to_numpy())
    np.minimum.at(least, node, conv)
    n_bytes[node], depth[node], row[node] = rows["n_bytes"], rows["place"], np.arange(len(rows))
    digest = np.full(size, None, object)
    last = np.flatnonzero(rows["place"].to_numpy() == rows["length"].to_numpy())
    digest[node[last]] = rows["ends"].to_numpy()[last]
    for places in reversed(levels):
        parents = trie.check[places]
        leaves[places] += children[places] == 0
        saved[places] += (n_convs[places] - 1) * n_bytes[places]
        for total, part in ((children, 1), (leaves, leaves[places]), (saved, saved[places])):
            np.add.at(total, parents, part)

    found = np.concatenate(levels)
    parents = trie.check[found]
    is_top = parents == 0
    hung = is_top & (depth[found] > 0)
    return pd.DataFrame(
        {
            "conv_id": least[found],
            "depth": depth[found],
            "parent_conv_id": pd.Series(least[parents], dtype="Int64").mask(is_top),
            "n_convs": n_convs[found],
            "n_children": children[found],
            "n_leaves": leaves[found],
            "saved_tokens": saved[found],
            "ends_sha256": digest[found],
            "top": is_top,
            **{q: pd.Series(rows[q].to_numpy()[row[found]], dtype="Int64").where(hung) for q in ("q1", "q2")},
        }
    )


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` is as ``turn_keys`` gives it; only the order of ``place`` within a
    conversation counts.  ``members`` (``conv_id``, distinct) may name conversations
    without turns; they end at the root.  A node stands for the conversations that
    begin with the same turns: ``conv_id`` is the smallest, ``n_convs`` their number,
    ``n_children`` and ``n_leaves`` count the nodes right below it and the childless
    ones in its subtree, and ``saved_tokens`` adds up over its subtree the bytes of
    turns that need not be stored or computed again.  ``ends_sha256`` is the digest of
    the ids of conversations that end at the node, in order, joined by commas.  The
    root has depth 0 and no parent.  No conversations give no rows.

    Work is shared out by node, never by conversation count: a common opening is
    split below it, equal conversations are one path with a weight.
    """
    members = turns.select("conv_id").distinct() if members is None else members
    paths = stored(_paths(turns, members), "paths")
    distinct = stored(_equal_conversations(paths.where("place = length")), "distinct")
    rows = paths.join(distinct, "conv_id")

    below = F.sum(F.col("length") - F.col("place") + 1)
    ended = F.when(F.col("place") == F.col("length"), F.col("ends"))
    figures = [F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.sum("copies").alias("n_convs")]
    figures += [F.max("n_bytes").alias("n_bytes"), F.max(ended).alias("ends"), F.min("q1").alias("q1"), F.min("q2").alias("q2")]
    upper = stored(rows.groupBy("p1", "p2").agg(below.alias("below"), *figures).where(F.col("below") > shard_turns), "upper")

    # Where a node is too large for a shard, so are all above it.
    large = broadcast_if_small(upper.select("p1", "p2", F.lit(True).alias("large")))
    rows = rows.join(large, ["p1", "p2"], "left")
    own = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = F.first(F.when(F.col("large").isNull(), F.xxhash64("p1", "p2")), ignorenulls=True).over(own)
    buckets = F.lit(paths.count() // shard_turns + 1)
    shards = rows.withColumn("bucket", F.pmod(top, buckets)).where("large is null").fillna(0, ["q1", "q2"])
    nodes = stored(shards.groupBy("bucket").applyInPandas(shard_nodes, f"{NODE}, top boolean, q1 long, q2 long"), "nodes")

    # What hangs right below each upper node, then along the way from each upper node to the root.
    parts = nodes.where("top").groupBy("q1", "q2").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    parts = parts.unionByName(upper.groupBy("q1", "q2").agg(F.count("*").alias("n"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved")))
    parts = parts.groupBy(F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(*(F.sum(c).alias(c) for c in ("n", "n_leaves", "saved")))
    direct = upper.join(parts, ["p1", "p2"]).withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("n_bytes"))
    direct = stored(direct, "upper")
    ways = rows.where("large").select(F.col("conv_id").alias("by"), "place", "p1", "p2")
    totals = (
        direct.select(F.col("conv_id").alias("by"), "depth", "n_leaves", "saved")
        .join(ways, "by")
        .where("place <= depth")
        .groupBy("p1", "p2")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    named = direct.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("above"))
    upper_nodes = (
        direct.drop("n_leaves", "saved")
        .join(totals, ["p1", "p2"])
        .join(named, ["q1", "q2"], "left")
        .select("conv_id", "depth", F.col("above").alias("parent_conv_id"), "n_convs", F.col("n").alias("n_children"), "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
    )
    tops = nodes.where("top").join(broadcast_if_small(named), ["q1", "q2"], "left").withColumn("parent_conv_id", F.col("above"))
    columns = upper_nodes.columns
    found = nodes.where("not top").select(columns).unionByName(tops.select(columns)).unionByName(upper_nodes)
    return found.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
