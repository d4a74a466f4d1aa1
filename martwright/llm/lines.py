"""Quality rules for texts, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field over the lines of a text: what
a line looks like and what its neighbours are decide together.  People label whole
documents, not lines.  A first model without links between lines therefore learns what
lines of good and of poor documents look like; lines of poor documents that look like
those of good ones then count as content, and the field is trained on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUED = bytes(range(0x80, 0xC0))  # all bytes of a character but its first
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"

# Labelled documents of either kind that the labeller learns from, and the most lines one may have.
SAMPLE = 500
SAMPLE_LINES = 60

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that occurs again in the text."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter(map(numbers.setdefault, words, range(n)), np.int64, n)
    pairs = np.unique(codes[:-1] * n + codes[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + codes[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def count_text(text: bytes) -> tuple[list[int], list[bytes]]:
    """The figures of ``COUNTS``, and the lines that have a word."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.translate(None, WHITE + CONTINUED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return [len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)], lines


def describe_lines(lines: list[bytes]) -> list[tuple[float, ...]]:
    """What the labeller sees of each line; all figures lie between 0 and about 1."""
    seen: dict[bytes, int] = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    rows = []
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        part = [1 - len(line.translate(None, kind)) / size for kind in (CAPITALS, SYMBOLS, DIGITS, b"!?")]
        rows.append(
            (
                1.0,
                min(n, 50) / 50,
                float(n < 4),
                *part,
                float(part[0] > 0.3),
                float(part[1] > 0.03),
                float(words[-1][-1:] in b".!?:"),
                float(seen[line] > 1),
                1 - len(set(words)) / n,
                min(size / n, 20) / 20,
            )
        )
    return rows


N_FEATURES = len(describe_lines([b"x"])[0])


@dataclass(frozen=True)
class LineLabeller:
    """Weights of the features for content against boilerplate, and of each pair of labels in a row (0: boilerplate)."""

    weights: np.ndarray
    links: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """Which lines of one text are content: the best sequence of labels by Viterbi decoding."""
        if not len(features):
            return np.zeros(0, bool)
        (stay0, rise), (fall, stay1) = self.links.tolist()
        first, *scores = (features @ self.weights).tolist()
        back, poor, good = [], 0.0, first
        for score in scores:
            from0, from1 = good + fall > poor + stay0, good + stay1 >= poor + rise
            back.append((from0, from1))
            poor, good = (good + fall if from0 else poor + stay0), (good + stay1 if from1 else poor + rise) + score
        labels = [good >= poor]
        for from0, from1 in reversed(back):
            labels.append(from1 if labels[-1] else from0)
        return np.array(labels[::-1], bool)


def train_labeller(texts: list[np.ndarray], labels: list[np.ndarray], linked: bool = True, rounds: int = 200) -> LineLabeller:
    """Fit the field to labelled lines by exact gradients (forward-backward); unlinked, to each line alone.

    Both labels get the same weight in total.  ``texts`` holds the features of each text's lines.
    """
    weights, links = np.zeros(N_FEATURES), np.zeros((2, 2))
    if not texts:
        return LineLabeller(weights, links)
    longest = max(map(len, texts))
    shown = np.zeros((len(texts), longest, N_FEATURES))
    truth = np.zeros((len(texts), longest), int)
    there = np.zeros((len(texts), longest), bool)
    for i, (features, own) in enumerate(zip(texts, labels)):
        shown[i, : len(own)], truth[i, : len(own)], there[i, : len(own)] = features, own, True
    # A text counts as much as all of its kind do together, divided by their number.
    good = (truth.sum(axis=1) * 2 > there.sum(axis=1)).astype(int)
    share = (0.5 / np.maximum(1, np.bincount(good, minlength=2)))[good] / there.sum(axis=1)
    pairs = there[:, 1:]
    step, slope = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for turn in range(1, rounds + 1):
        score = np.stack([np.zeros(truth.shape), shown @ weights], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(*(ahead[:, t - 1, i, None] + links[i] for i in (0, 1))) + score[:, t]
            u = longest - 1 - t
            come = np.logaddexp(*(links[:, i] + (score[:, u + 1, i] + behind[:, u + 1, i])[:, None] for i in (0, 1)))
            behind[:, u] = np.where(there[:, u + 1, None], come, 0)
        whole = np.logaddexp(*np.moveaxis(ahead + behind, 2, 0))
        chance = np.exp(ahead[..., 1] + behind[..., 1] - whole)
        rise = np.einsum("dt,dtf->f", (truth - chance) * there * share[:, None], shown)
        turns = np.zeros((2, 2))
        for i in (0, 1):
            for j in (0, 1):
                expected = np.exp(ahead[:, :-1, i] + links[i, j] + score[:, 1:, j] + behind[:, 1:, j] - whole[:, 1:])
                real = (truth[:, :-1] == i) & (truth[:, 1:] == j)
                turns[i, j] = ((real - expected) * pairs * share[:, None]).sum() * linked
        # Adam, with a small pull towards zero.
        toward = np.r_[rise - 1e-4 * weights, (turns - 1e-3 * links).ravel()]
        step, slope = 0.9 * step + 0.1 * toward, 0.99 * slope + 0.01 * toward**2
        move = 0.1 * (step / (1 - 0.9**turn)) / (np.sqrt(slope / (1 - 0.99**turn)) + 1e-9)
        weights, links = weights + move[:N_FEATURES], links + move[N_FEATURES:].reshape(2, 2) * linked
    return LineLabeller(weights, links)


def learn_lines(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineLabeller:
    """A labeller from documents that people have marked as good (``quality`` 1) or poor (0).

    It learns from at most ``sample`` documents of either kind with at most 60 lines,
    chosen by a hash of their ids.  Without documents of both kinds every line counts
    as content.
    """
    drawn = None
    for quality in (0, 1):
        some = labels.where(F.col("quality") == quality).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = some if drawn is None else drawn.unionByName(some)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, quality in zip(*(column.to_pylist() for column in batch.columns)):
                lines = [line for line in text.split(b"\n") if line.strip()]
                if 0 < len(lines) <= SAMPLE_LINES:
                    kept.append((quality, np.array(describe_lines(lines), np.float32).tobytes()))
            quality, features = zip(*kept) if kept else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(quality, pa.int32()), pa.array(features, pa.binary())], ["quality", "features"])

    chosen = docs.where("text is not null").join(F.broadcast(drawn), "doc_id").select(F.col("text").cast("binary"), F.col("quality").cast("int"))
    found = sorted((r["quality"], bytes(r["features"])) for r in chosen.mapInArrow(scan, "quality int, features binary").collect())
    if {quality for quality, _ in found} != {0, 1}:
        return LineLabeller(np.eye(N_FEATURES)[0], np.zeros((2, 2)))
    texts = [np.frombuffer(features, np.float32).reshape(-1, N_FEATURES).astype(float) for _, features in found]
    marks = [np.full(len(features), quality) for (quality, _), features in zip(found, texts)]
    first = train_labeller(texts, marks, linked=False)
    marks = [mark | (features @ first.weights > 0) if not mark[0] else mark for mark, features in zip(marks, texts)]
    return train_labeller(texts, marks)


def judge_lines(docs: DataFrame, labeller: LineLabeller, content_share: float = 0.5) -> DataFrame:
    """Per document the figures of ``COUNTS``, ``content_share`` and whether it is ``kept``.

    A word is a run of anything but ASCII white space.  ``n_repeat_words`` are words in
    windows of three that occur again, ``n_dup_lines`` lines equal to an earlier one.
    ``base_failed`` are texts of fewer than 50 words and those of which more than half
    repeats.  Of the others those are kept in which lines marked as content hold at least
    ``content_share`` of the words.  A null text has no words.  Repeated rows come out
    repeated; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = [], []
            for text in batch.column(1):
                figures, lines = count_text(text.as_py() or b"")
                content = labeller.content(np.array(describe_lines(lines)).reshape(-1, N_FEATURES))
                words = np.array([len(line.split()) for line in lines], np.int64)
                counts.append(figures)
                shares.append(float(words[content].sum() / max(1, words.sum())))
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), pa.array(shares, pa.float64())], ["doc_id", *COUNTS, "content_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "".join(f"{name} long, " for name in COUNTS)
    judged = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, f"doc_id {kind}, {columns}content_share double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= content_share))
