"""Finding and removing passages of test items in a corpus.

The words of all test items go into one generalised suffix automaton.  The words
of a document stream through it; after each word the automaton knows the longest
run of words up to there that also occurs in an item, and in which items.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import with_text

# A word is a run of ASCII digits, ASCII letters and bytes of other characters;
# everything else becomes a space, and A to Z become small letters.
WORD_BYTES = bytes(
    c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
# Words of test items that one automaton holds; more items make more automata.
ITEM_WORDS = 500_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences.

    ``window``: a run of so many words is a match; an item with fewer words
    matches as a whole.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.codes: dict[bytes, int] = {}
        coded = [(item, [self.codes.setdefault(w, len(self.codes)) for w in words]) for item, words in items if words]
        for _, sequence in coded:
            last = 0
            for code in sequence:
                last = self._extend(last, code)
        self.shortest = min((min(len(s), window) for _, s in coded), default=0)
        self._mark(coded)

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._exact(last, code)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        self.link[new] = self._exact(last, code) if last >= 0 else 0
        return new

    def _state(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _exact(self, before: int, code: int) -> int:
        """The state after ``before`` whose longest run ends just there, split off if need be."""
        state = self.next[before][code]
        if self.length[state] == self.length[before] + 1:
            return state
        split = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = split
        while before >= 0 and self.next[before].get(code) == state:
            self.next[before][code] = split
            before = self.link[before]
        return split

    def _mark(self, coded: list[tuple[object, list[int]]]) -> None:
        """Note for each state the items that hold its runs, and the short items that end in it."""
        self.items: list[set] = [set() for _ in self.next]
        self.short: list[tuple[tuple[int, object], ...]] = [()] * len(self.next)
        for item, sequence in coded:
            state = 0
            for code in sequence:
                state = up = self.next[state][code]
                while up > 0 and self.length[up] >= self.window and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if len(sequence) < self.window:
                self.short[state] += ((len(sequence), item),)
        # The state above each one that still holds runs of a whole window.
        self.anchor = list(range(len(self.next)))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[above] >= self.window:
                self.anchor[state] = self.anchor[above]
            self.short[state] += self.short[above]

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans ``[start, end)`` of words inside any match, merged, and the items matched."""
        spans: list[list[int]] = []
        found: set = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, found
        get = self.codes.get
        codes = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(codes < 0), [len(words)]))
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            self._stream(codes[gaps[k] + 1 : gaps[k + 1]].tolist(), int(gaps[k]) + 1, spans, found)
        return spans, found

    def _stream(self, codes: list[int], offset: int, spans: list[list[int]], found: set) -> None:
        state = run = 0
        for end, code in enumerate(codes, offset + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                run += 1
            longest = run if run >= self.window else 0
            if longest:
                found |= self.items[self.anchor[state]]
            for length, item in self.short[state]:
                if length <= run:
                    found.add(item)
                    longest = max(longest, length)
            if longest:
                start = end - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])


SPANS = "array<struct<start:long,end:long>>"


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat test items: one row per document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``spans`` (word
    positions, end exclusive, inside any run of ``window`` words of an item, or inside
    a whole item that has fewer words) and ``items`` (ids of the items concerned, as
    sorted strings).

    Null and empty texts have no words and match nothing; nor does an item
    without words.  Repeated items are all named.  An item without an id is not a
    test item.  Rows that agree in ``doc_id`` and text are reported as one.  The items are
    taken in blocks of a bounded number of words, and each block sees all documents.
    """
    tests = items.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    total = tests.select(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(total // ITEM_WORDS) + 1
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, spans {SPANS}, items array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def matched(block: int) -> DataFrame:
        rows = tests.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item"], words_of(r["text"])) for r in rows])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(shared.value, window)
            for batch in batches:
                counts, spans, found = [], [], []
                for text in batch.column(2):
                    words = words_of(text.as_py())
                    where, which = automaton.matches(words)
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in where])
                    found.append(sorted(which))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(spans, spans_type), pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "text_key", "n_words", "spans", "items"],
                )

        return texts.mapInArrow(scan, schema)

    found = reduce(DataFrame.unionAll, [matched(block) for block in range(blocks)])
    return found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def covered_words(spans: str) -> F.Column:
    """Number of words inside the sorted, possibly overlapping spans of a column."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text less the words of the spans and what stands between and right after them."""
    raw = text.encode()
    marked = np.frombuffer(b" " + raw.translate(WORD_BYTES) + b" ", np.uint8) != 32
    starts = np.append(np.flatnonzero(~marked[:-1] & marked[1:]), len(raw))
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : max(at, starts[start])])
        at = max(at, starts[end])
    return b"".join([*kept, raw[at:]]).decode().strip()


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """The documents without passages of test items.

    Spans found by ``find_passages`` are cut out of the text.  A document of which
    they cover ``coverage`` or more of the words is a copy of test material and is
    left out whole.  Documents without a match, null texts included, stay as they
    are; all columns are kept, and ``n_chars``, if there is one, follows the text.
    """
    found = find_passages(docs, items, window).where(F.size("spans") > 0)
    verdicts = found.select(
        F.col("doc_id").alias("_id"),
        F.col("text_key").alias("_key"),
        F.col("spans").alias("_spans"),
        (covered_words("spans") >= coverage * F.col("n_words")).alias("_copy"),
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if where is None else without_spans(text, [(span["start"], span["end"]) for span in where])
                for text, where in zip(texts, spans)
            ],
            dtype=object,
        )

    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("_key"))
    rows = docs.select(F.struct("*").alias("_row")).join(verdicts, same, "left")
    hit = F.col("_spans").isNotNull()
    kept = rows.where(~F.coalesce("_copy", F.lit(False)))
    # Texts without a match are null on their way through Python.
    text = F.when(hit, cut(F.when(hit, F.col("_row.text")), F.col("_spans"))).otherwise(F.col("_row.text"))
    return with_text(kept.select("_row", text.alias("_text")), docs.columns)
