"""Near-duplicate documents by SimHash, found around the code words of a covering code.

A fingerprint has 64 bits.  Two stretches of 23 bits each are covered by the binary
Golay code: no pattern of 23 bits is more than 3 bits away from a code word.  Pairs
of code words are the anchors.  A fingerprint belongs to its nearest anchor and is
copied to every anchor that some fingerprint within the linking distance could belong
to.  Two fingerprints within that distance thus meet at the anchor of either, and are
compared there and nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.tables import broadcast_if_small, stored

# Words are runs of anything but ASCII white space; A to Z become small letters.
FOLD = bytes(32 if c in b" \t\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) Golay code
BLOCK, RADIUS, CHECKS = 23, 3, 11


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64 majority bits of the hashes of all shingles; 0 for a text without words."""
    words = (text or b"").translate(FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = (ends - lengths + 1)[: len(last)].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, f"doc_id {kind}, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator polynomial; 0 for code words."""
    rest = words.copy()
    for bit in range(BLOCK - 1, CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - CHECKS), 0)
    return rest


@cache
def _errors(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All patterns of up to ``RADIUS + extra`` bits, ordered by syndrome, with their weights and each syndrome's start."""
    patterns = [
        (sum(1 << bit for bit in bits), weight) for weight in range(RADIUS + extra + 1) for bits in combinations(range(BLOCK), weight)
    ]
    words, weights = (np.array(x, np.int64) for x in zip(*patterns))
    found = _syndromes(words)
    order = np.lexsort((weights, found))
    return words[order], weights[order], np.searchsorted(found[order], np.arange((1 << CHECKS) + 1))


def anchors(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each fingerprint its anchors: row number, anchor, and whether it is its own (nearest) one."""
    words, weights, starts = _errors(distance)
    rows, anchor, beyond = np.arange(len(values)), np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for block in range(2):
        part = (values[rows] >> (BLOCK * block)) & ((1 << BLOCK) - 1)
        syndrome = _syndromes(part)
        count = starts[syndrome + 1] - starts[syndrome]
        source = np.repeat(np.arange(len(rows)), count)
        pick = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + starts[syndrome][source]
        excess = beyond[source] + np.maximum(0, weights[pick] - RADIUS)
        near = excess <= distance
        source, pick = source[near], pick[near]
        anchor = anchor[source] << BLOCK | (part[source] ^ words[pick])
        rows, beyond = rows[source], excess[near]
    return rows, anchor, beyond == 0


def linked_fingerprints(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose fingerprints differ in 1 to ``distance`` bits.

    ``distinct`` has one row per fingerprint, with its ``node`` number.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for at in range(0, len(values), 2048):
                part = values[at : at + 2048]
                rows, anchor, own = anchors(part, distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[at : at + 2048][rows]), pa.array(part[rows]), pa.array(anchor), pa.array(own)],
                    ["node", "fingerprint", "anchor", "own"],
                )

    copies = distinct.select("node", "fingerprint").mapInArrow(spread, "node long, fingerprint long, anchor long, own boolean")
    own = copies.where("own").select("anchor", F.col("node").alias("a"), F.col("fingerprint").alias("left"))
    near = copies.select("anchor", F.col("node").alias("b"), F.col("fingerprint").alias("right"))
    apart = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    # Spark takes the copies for as small as the fingerprints they come from, and would broadcast them.
    return own.join(near.hint("merge"), "anchor").where((apart > 0) & (apart <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits; the
    component is the smallest ``doc_id`` reachable over links.  A text with fewer
    words than a shingle is hashed as a whole; null texts and texts without words
    have fingerprint 0 and link like any other.  Repeated rows come out repeated,
    in one group.  ``doc_id`` is a whole number; other columns are not read.

    Equal fingerprints are collapsed first, so a group of copies costs one row
    in the comparison however large it is, and one fingerprint has at most a few
    thousand others within reach.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")), "distinct")
    components = connected_components(linked_fingerprints(distinct, distance))
    groups = distinct.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents less all but the first (by ``doc_id``) of each near-duplicate group, all columns kept.

    Rows that share an id are told apart by their text, so they all stay unless they
    are near copies.  A row without an id takes its place by a hash of its text.
    """
    own = F.xxhash64("doc_id", "text")
    place = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text"), shingle, distance)
    counted = groups.groupBy(F.col("doc_id").alias("_id"), "component_id").agg((F.count("*") > 1).alias("_again"))
    counted = stored(counted, "groups")
    places = docs.select(own.alias("_id"), place.alias("_place")).distinct()
    # Rows are few bytes each, so Spark would go by the size of the files and broadcast these sides too.
    first = counted.join(places.hint("merge"), "_id").groupBy("component_id").agg(F.min_by("_id", F.struct("_place", "_id")).alias("_id"))
    # Most rows are neither later copies nor repeated; those need no shuffle of their texts.
    marks = stored(
        counted.join(first.select("_id", F.lit(True).alias("_first")).hint("merge"), "_id", "left")
        .select("_id", F.col("_first").isNull().alias("_later"), "_again")
        .where("_later or _again"),
        "copies",
    )
    rows = docs.select(own.alias("_own"), F.struct("*").alias("_row"))
    marked = rows.join(broadcast_if_small(marks), F.col("_own") == F.col("_id"), "left")
    repeated = marked.where("not _later").dropDuplicates(["_own"])
    return marked.where("_id is null").select("_row.*").unionAll(repeated.select("_row.*"))
