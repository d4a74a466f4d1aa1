"""Removing long byte strings that repeat, within a document or across the corpus.

Every suffix that starts a string of the given length is ordered against all others
that begin alike, one bucket of suffixes at a time.  Buckets are keyed by a cover
sample: out of each string the 32-byte block with the lowest hash, so that equal
strings have the same sample at the same place, and only a fortieth of all positions
is sampled.  Around each sample lies the stretch of text whose strings it stands for.
Stretches that are equal as a whole tie for all their suffixes at once, and the ranks
of the sampled stretches settle them; only where stretches of one bucket differ are
their suffixes compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tables import broadcast_if_small, stored

SAMPLE = 32
LOWEST = -(1 << 63)
CHUNK = 1 << 20
POSITION_BITS = np.uint64((1 << 24) - 1)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the base and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(length, b, np.uint64)]) for b in (BASE, inverse)]
    return np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64), *powers


class Hashed:
    """Hashes of all substrings of a stretch of bytes, each in constant time."""

    def __init__(self, data: np.ndarray, reach: int) -> None:
        values, powers, self.inverse = _powers(CHUNK + 2 * reach)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= MIX
        return mixed ^ (mixed >> np.uint64(29))


def stretches(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a sample: first and last start, sample hash, stretch hash.

    ``valid`` marks the positions at which a string of ``length`` bytes may start.
    """
    hashed = Hashed(data, length)
    starts = np.arange(len(data) - SAMPLE + 1)
    lowest = (hashed.of(starts, starts + SAMPLE) & ~POSITION_BITS) | starts.astype(np.uint64)
    # The minimum over all samples of a string, by doubling.
    width, span = length - SAMPLE + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[: span - width], lowest[width - span :])
    sample = np.where(valid[: len(lowest)], (lowest & POSITION_BITS).astype(np.int64), -1)
    first = np.flatnonzero(np.diff(sample, prepend=-2))
    last = np.append(first[1:], len(sample)) - 1
    real = sample[first] >= 0
    first, last = first[real], last[real]
    at = sample[first]
    whole = hashed.of(first, last + length) + (last - first).astype(np.uint64)
    return first, last, hashed.of(at, at + SAMPLE), whole


def _chunks(texts: list[bytes | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to stretches of bounded size: bytes, valid starts, document number and offset of each byte."""
    part: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(piece for _, _, piece in part), np.uint8)
        sizes = np.array([len(piece) for _, _, piece in part])
        begins = np.cumsum(sizes) - sizes
        numbers = np.repeat(np.arange(len(part)), sizes)
        inside = np.arange(len(data)) - begins[numbers]
        return (
            data,
            inside <= sizes[numbers] - length,
            np.array([n for n, _, _ in part])[numbers],
            inside + np.array([offset for _, offset, _ in part])[numbers],
        )

    for number, text in enumerate(texts):
        if text is None or len(text) < length:
            continue
        for offset in range(0, len(text) - length + 1, CHUNK // 2):
            piece = text[offset : offset + CHUNK // 2 + length - 1]
            part.append((number, offset, piece))
            size += len(piece)
            if size >= CHUNK // 2:
                yield joined()
                part, size = [], 0
    if part:
        yield joined()


def _later(key: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each row has an earlier one (by id, then start) with the same key here.  Rows that agree in all are not earlier than each other."""
    order = np.lexsort((start, ids, key))
    new = np.flatnonzero(np.r_[True, key[order[1:]] != key[order[:-1]]][: len(order)])
    first = np.repeat(order[new], np.diff(new, append=len(order)))
    again = np.empty(len(key), bool)
    again[order] = (ids[order] != ids[first]) | (start[order] != start[first])
    return again


def _emit(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], [f"c{i}" for i in range(len(columns))])


def _sampled(texts: DataFrame, length: int) -> DataFrame:
    """One row per stretch: bucket, stretch, document, and its starts with a mark if an earlier equal one was at hand."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("key").to_numpy(), []
            for data, valid, numbers, offsets in _chunks(batch.column("text").to_pylist(), length):
                first, last, bucket, whole = stretches(data, valid, length)
                found.append((bucket, whole, ids[numbers[first]], offsets[first], last - first))
            if found:
                bucket, whole, doc, start, more = (np.concatenate(x) for x in zip(*found))
                again = _later(whole, doc, start)
                # Settled rows need no bucket; they are spread evenly.
                bucket = np.where(again, (doc.astype(np.uint64) + start.astype(np.uint64)) * MIX, bucket)
                yield _emit(bucket, whole, doc, start * 256 + more * 2 + again)

    return texts.mapInArrow(scan, "bucket long, whole long, key long, place long")


def _single(marked: DataFrame, length: int) -> DataFrame:
    """One row per start inside the undecided stretches of each document: string, document, start and mark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("key").to_numpy(), []
            for text, doc, places in zip(batch.column("text"), ids, batch.column("undecided")):
                places = places.values.to_numpy()
                text = text.as_py()
                for start, more in zip((places // 256).tolist(), (places % 256 // 2).tolist()):
                    found.append((doc, start, text[start : start + more + length]))
            for at in range(0, len(found), 4096):
                part = found[at : at + 4096]
                data = np.frombuffer(b"".join(p[2] for p in part), np.uint8)
                counts = np.array([len(p[2]) for p in part])
                strings = counts - length + 1
                row = np.repeat(np.arange(len(part)), strings)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                begin = (np.cumsum(counts) - counts)[row] + inside
                name = Hashed(data, length).of(begin, begin + length)
                doc = np.array([p[0] for p in part])[row]
                start = np.array([p[1] for p in part])[row] + inside
                again = _later(name, doc, start)
                name = np.where(again, (doc.astype(np.uint64) + start.astype(np.uint64)) * MIX, name)
                yield _emit(name, doc, start * 256 + again)

    return marked.mapInArrow(scan, "name long, key long, place long")


def repeated_starts(texts: DataFrame, length: int = 100) -> DataFrame:
    """``key`` and ``places`` of ``texts`` (``key``, binary ``text``) where strings of ``length`` bytes start that also start earlier.

    Rows with one key are copies of one document.  A place is ``start * 256 + 2 * n`` for the ``n + 1`` starts from ``start`` on;
    the lowest bit carries nothing.
    """
    settled = F.col("place") % 2 == 1
    same = Window.partitionBy("bucket", "whole").orderBy("key", "place")
    ranked = _sampled(texts, length).repartition("bucket").withColumn("nth", F.when(settled, 2).otherwise(F.rank().over(same)))
    bucket = Window.partitionBy("bucket")
    mixed = F.min("whole").over(bucket) != F.max("whole").over(bucket)
    known = ranked.withColumn("open", (F.col("nth") == 1) & mixed).where("open or nth > 1")
    marks = stored(
        known.groupBy("key").agg(
            F.collect_set(F.when(~F.col("open"), F.col("place"))).alias("places"),
            F.collect_set(F.when(F.col("open"), F.col("place"))).alias("undecided"),
        ),
        "stretches",
    )
    marked = texts.join(marks.where(F.size("undecided") > 0).select("key", "undecided"), "key")
    order = Window.partitionBy("name").orderBy("key", "place")
    single = _single(marked, length).withColumn("nth", F.rank().over(order)).where((F.col("nth") > 1) | settled)
    starts = single.groupBy("key").agg(F.collect_set(F.floor(F.col("place") / 256) * 256).alias("places"))
    return marks.select("key", "places").unionAll(starts).groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))


def removed_runs(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of bytes that the strings at ``places`` cover."""
    begin = np.sort(places)
    end = np.maximum.accumulate(begin // 256 + begin % 256 // 2 + length) if len(begin) else begin
    begin = begin // 256
    new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]]) if len(begin) else begin
    return begin[new], np.append(end[new[1:] - 1], end[-1:])


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and binary ``text``; the key names one text and is the id where that does."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    name = F.xxhash64("doc_id", "text")
    shared = texts.where("doc_id is not null").groupBy("doc_id").agg((F.min(name) != F.max(name)).alias("shared")).where("shared")
    shared = broadcast_if_small(stored(shared.select(F.col("doc_id").alias("id"), "shared"), "shared_ids"))
    plain = F.col("doc_id").isNotNull() & F.col("shared").isNull()
    # A key that is never null lets the joins of both passes deal out the texts alike, and Spark does it once.
    key = F.coalesce(F.when(plain, F.col("doc_id")), name.bitwiseOR(F.lit(LOWEST)))
    return texts.join(shared, F.col("doc_id") == F.col("id"), "left").select(key.alias("key"), "doc_id", "text")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document less each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same
    one.  Strings are judged on the input, may overlap and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``runs`` (start and end of each removed run, in
    bytes) and ``kept``, the remaining bytes; a cut may fall inside a character.  A
    null text is empty, and texts shorter than ``length`` stay whole.  ``doc_id`` is
    a whole number; other columns are not read.  Strings are compared by 64-bit hashes.

    Rows that agree in id and text are one document, so neither loses anything to
    the other.  Documents without an id, or with one that another text has too,
    come before all others, in the order of a hash of both.
    """
    texts = _keyed(docs)
    places = repeated_starts(texts, length)
    run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept, sizes = [], [], []
            for text, where in zip(batch.column("text"), batch.column("places")):
                text = text.as_py()
                begin, end = removed_runs(where.values.to_numpy(), length) if where.is_valid else ((), ())
                runs.append([{"start": a, "end": b} for a, b in zip(begin, end)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)])))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, run), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "runs", "kept"],
            )

    return texts.join(places, "key", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, runs array<struct<start:long,end:long>>, kept binary"
    )
