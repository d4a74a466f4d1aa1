"""Best-fit packing of documents into training sequences of one fixed length.

Documents that came from one source, or that are copies of one another, never
share a sequence.  Each sequence (bin) therefore carries two bitmaps, one of the
sources and one of the duplicate clusters it holds; bins are kept in order of
their free room, and the search for a place starts at the tightest bin that is
large enough and moves on to its successors until one has neither bit set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.simhash import near_duplicates
from martwright.llm.tables import broadcast_if_small, stored

SCAN = 512


class OpenBins:
    """Bins in order of free room, with the sources and clusters that each holds."""

    def __init__(self, capacity: int, sources: int, clusters: int, most: int) -> None:
        self.capacity = capacity
        self.room = np.empty(most, np.int64)  # ascending; parallel to order
        self.order = np.empty(most, np.int64)
        self.size = 0
        self.made = 0
        self.sources = np.zeros((most, sources // 64 + 1), np.uint64)
        self.clusters = np.zeros((most, clusters // 64 + 1), np.uint64)

    def _tightest(self, length: int, source: int, cluster: int) -> int | None:
        source_bit, cluster_bit = np.uint64(1 << source % 64), np.uint64(1 << cluster % 64)
        at = int(np.searchsorted(self.room[: self.size], length))
        while at < self.size:
            bins = self.order[at : min(at + SCAN, self.size)]
            taken = self.sources[bins, source // 64] & source_bit
            if cluster:
                taken |= self.clusters[bins, cluster // 64] & cluster_bit
            free = np.flatnonzero(taken == 0)
            if free.size:
                return at + int(free[0])
            at += SCAN
        return None

    def put(self, length: int, source: int, cluster: int) -> int:
        """The bin that takes a piece; cluster 0 is that of texts without copies."""
        at = self._tightest(length, source, cluster)
        if at is None:
            chosen, room = self.made, self.capacity - length
            self.made += 1
        else:
            chosen, room = int(self.order[at]), int(self.room[at]) - length
            self.size -= 1
            self.room[at : self.size] = self.room[at + 1 : self.size + 1]
            self.order[at : self.size] = self.order[at + 1 : self.size + 1]
        to = int(np.searchsorted(self.room[: self.size], room))
        self.room[to + 1 : self.size + 1] = self.room[to : self.size]
        self.order[to + 1 : self.size + 1] = self.order[to : self.size]
        self.room[to], self.order[to] = room, chosen
        self.size += 1
        self.sources[chosen, source // 64] |= np.uint64(1 << source % 64)
        self.clusters[chosen, cluster // 64] |= np.uint64(1 << cluster % 64)
        return chosen


def fill_bins(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece, given in the order in which pieces are to be placed."""
    source_codes = pd.factorize(sources, use_na_sentinel=False)[0]
    codes, kinds = pd.factorize(clusters, use_na_sentinel=False)
    repeated = np.bincount(codes, minlength=len(kinds)) > 1
    cluster_codes = np.where(repeated, np.cumsum(repeated), 0)[codes]
    bins = OpenBins(capacity, int(source_codes.max(initial=0)), int(cluster_codes.max(initial=0)), len(lengths))
    return np.fromiter(
        (bins.put(int(n), int(s), int(c)) for n, s, c in zip(lengths, source_codes, cluster_codes)),
        np.int64,
        len(lengths),
    )


def joint_clusters(first: pd.Series, second: pd.Series) -> pd.Series:
    """One number for all rows that agree in either column, directly or by way of other rows."""
    joint = pd.Series(np.arange(len(first)), first.index)
    while True:
        wider = joint.groupby(first).transform("min").groupby(second).transform("min")
        if wider.equals(joint):
            return joint
        joint = wider


def near_copies(docs: DataFrame) -> DataFrame:
    """The ``near_cluster`` of every document that has near copies, by a ``key`` of its id and text."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    groups = near_duplicates(keyed).select(F.col("doc_id").alias("key"), F.col("component_id").alias("near_cluster")).distinct()
    groups = stored(groups, "near_copies")
    shared = groups.groupBy("near_cluster").count().where("count > 1").select("near_cluster")
    return groups.join(broadcast_if_small(shared), "near_cluster", "left_semi")


def pack_documents(docs: DataFrame, capacity: int = 8192, group_rows: int = 4096, near: DataFrame | None = None) -> DataFrame:
    """Assign every document to training sequences of ``capacity`` characters.

    A document takes its characters and one end mark, so an empty or null text
    takes one place.  A text longer than a sequence is cut into pieces; all but
    the last fill a sequence each.  Returns one row per piece: ``doc_id``,
    ``text_key`` (a hash of the text), ``piece`` (from 0), ``start`` and ``length`` of the piece in characters
    (the last piece without its end mark), ``sequence_id`` and ``position`` (from 0) in the sequence.

    Pieces are dealt by a hash of id and text into groups of about ``group_rows``
    pieces, each packed on its own, longest piece first and then by id; no group
    grows with the data, and a source or a cluster with a third of all rows is
    spread over all groups.  Texts are copies when they agree in lower case with
    white space folded, or when ``near`` (from ``near_copies``) has them in one cluster;
    leave it out for documents without near copies.  A null source is a source of its own.  Repeated rows are
    placed one by one, as copies.  Other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    folded = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_key"),
        F.xxhash64(folded).alias("cluster"),
        (F.length(text) + 1).cast("long").alias("size"),
        *([] if near is None else [F.xxhash64("doc_id", "text").alias("key")]),
    )
    if near is not None:
        rows = rows.join(broadcast_if_small(near), "key", "left").withColumn("near_cluster", F.coalesce("near_cluster", "key")).drop("key")
    full = F.floor((F.col("size") - 1) / capacity)
    pieces = rows.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), full)).alias("piece")
    ).withColumn("taken", F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity))
    total = pieces.select(F.count("*")).first()[0]
    groups = max(1, -(-total // group_rows))
    # A piece that fills a sequence needs no search; packing it in a group costs nothing.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "piece", F.lit(11)), F.lit(groups)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["taken", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        clusters = joint_clusters(frame["cluster"], frame["near_cluster"]) if "near_cluster" in frame else frame["cluster"]
        chosen = fill_bins(frame["taken"].to_numpy(), frame["source"], clusters, capacity)
        last = (frame["piece"] + 1) * capacity >= frame["size"]
        group = int(frame["group"].iloc[0])
        return pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "text_key": frame["text_key"],
                "piece": frame["piece"],
                "start": frame["piece"] * capacity,
                "length": frame["taken"] - last,
                "sequence_id": chosen * groups + group,
                "position": pd.Series(chosen).groupby(chosen).cumcount(),
            }
        )

    schema = "doc_id long, text_key long, piece long, start long, length long, sequence_id long, position long"
    return dealt.groupBy("group").applyInPandas(pack, schema)


def packed_texts(docs: DataFrame, pieces: DataFrame, capacity: int = 8192) -> DataFrame:
    """Add to each piece the text that it holds.  ``capacity`` is that of the packing.

    Rows that lack or share an id are told apart by their text.
    """

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [text[i : i + capacity] for i in range(0, len(text) + 1, capacity)])

    named = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = named.dropDuplicates(["_id", "_key"]).select("_id", "_key", F.posexplode(cut("text")).alias("_piece", "text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")) & (F.col("piece") == F.col("_piece"))
    return pieces.join(texts, same, "left").drop("_id", "_key", "_piece")
