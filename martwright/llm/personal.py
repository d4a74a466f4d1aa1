"""Finding personal data: fixed patterns, and a character model that adds what they miss.

The model is a bidirectional LSTM whose tag scores feed a linear-chain CRF.  It is
trained here, with numpy, on spans that the patterns label in a bounded sample of
texts.  It reads texts in overlapping windows around digits and @ signs, without
which no kind of personal data comes; where windows overlap, each character takes
its tag from the window in which it stands deepest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import with_text

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TRIGGER = re.compile("[0-9@]")
NOT_DIGITS = re.compile("[^0-9]")

WINDOW, HOP, REACH = 96, 48, 40
TRAINING_LENGTH = 1 << 16
TAGS = 1 + 2 * len(KINDS)  # none, then begin and inside of each kind
HIDDEN = 16
SYMBOLS = "@.+-() _%:/=,\n"
Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    digits = NOT_DIGITS.sub("", match)
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """All valid matches, leftmost first and not overlapping within a kind."""
    if not TRIGGER.search(text):
        return []
    return sorted(
        (m.start(), k, m.end())
        for k, kind in enumerate(KINDS)
        if kind != "email" or "@" in text
        for m in PATTERNS[kind].finditer(text)
        if is_valid(kind, m[0])
    )


def _symbol_table() -> np.ndarray:
    table = np.full(256, 4, np.int64)  # 255 stands for everything beyond ASCII
    table[255] = 3
    table[48:58], table[97:123], table[65:91] = 0, 1, 2
    for i, symbol in enumerate(SYMBOLS):
        table[ord(symbol)] = 5 + i
    return table


TABLE = _symbol_table()


def symbols_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return TABLE[np.where(codes < 128, codes, 255)]


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows over all text within reach of a digit or an @."""
    starts: list[int] = []
    for m in TRIGGER.finditer(text):
        if not starts or m.start() - REACH > starts[-1] + HOP:
            starts.append(max(0, m.start() - REACH))
        elif m.start() + REACH > starts[-1] + WINDOW and starts[-1] + WINDOW < len(text):
            starts.append(starts[-1] + HOP)
    return starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """The network: symbol weights, two LSTMs, tag weights and tag transitions."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        kinds = 5 + len(SYMBOLS)

        def draw(rows: int, columns: int) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.weights = {"out": draw(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, np.float32), "moves": np.zeros((TAGS, TAGS), np.float32)}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = draw(kinds, 4 * HIDDEN)
            self.weights[f"{side}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.weights[f"{side}_own"] = draw(HIDDEN, 4 * HIDDEN)

    def _read(self, side: str, symbols: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM over windows (time first), with what its gradient needs."""
        own, given = self.weights[f"{side}_own"], self.weights[f"{side}_in"][symbols]
        state = cell = np.zeros((symbols.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*symbols.shape, HIDDEN), np.float32), []
        for t in range(len(symbols)):
            z = given[t] + state @ own
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            add, keep, show = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, cell = cell, keep * cell + add * new
            out = np.tanh(cell)
            steps.append((state, before, add, keep, show, new, out))
            states[t] = state = show * out
        return states, steps

    def scores(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Tag scores of windows, time first."""
        ahead, first = self._read("ahead", symbols)
        back, second = self._read("back", symbols[::-1])
        both = np.concatenate((ahead, back[::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, first, second

    def _learn(self, side: str, symbols: np.ndarray, steps: list, slope: np.ndarray, into: dict[str, np.ndarray]) -> None:
        """Gradient of one LSTM, from the last step to the first."""
        own = self.weights[f"{side}_own"]
        for_own, parts = np.zeros_like(own), np.empty((*symbols.shape, own.shape[1]), np.float32)
        state_slope = cell_slope = np.zeros_like(slope[0])
        for t in range(len(symbols) - 1, -1, -1):
            state, before, add, keep, show, new, out = steps[t]
            down = slope[t] + state_slope
            cell_slope = cell_slope + down * show * (1 - out**2)
            z = np.concatenate(
                (
                    cell_slope * new * add * (1 - add),
                    cell_slope * before * keep * (1 - keep),
                    down * out * show * (1 - show),
                    cell_slope * add * (1 - new**2),
                ),
                axis=1,
            )
            for_own += state.T @ z
            parts[t] = z
            state_slope, cell_slope = z @ own.T, cell_slope * keep
        present = np.eye(len(self.weights[f"{side}_in"]), dtype=np.float32)[symbols.ravel()]
        into[f"{side}_in"], into[f"{side}_own"] = present.T @ parts.reshape(-1, own.shape[1]), for_own

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags under the CRF, and its gradient."""
        scores, both, first, second = self.scores(symbols)
        moves, (length, many) = self.weights["moves"], tags.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        place = np.arange(length)[:, None], np.arange(many)[None, :], tags
        loss = total.sum() - scores[place].sum() - moves[tags[:-1], tags[1:]].sum()
        slope = np.exp(alpha + beta - total[None, :, None])
        slope[place] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None])
        for_moves = pairs.sum(axis=(0, 1))
        np.subtract.at(for_moves, (tags[:-1], tags[1:]), 1)
        slope /= many
        found = {"out": np.tensordot(both, slope, ((0, 1), (0, 1))), "bias": slope.sum(axis=(0, 1)), "moves": for_moves / many}
        down = slope @ self.weights["out"].T
        self._learn("ahead", symbols, first, down[:, :, :HIDDEN], found)
        self._learn("back", symbols[::-1], second, down[::-1, :, HIDDEN:], found)
        return float(loss) / many, found

    def fit(self, symbols: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.03) -> list[float]:
        """Adam over shuffled batches of windows; returns the mean loss of each epoch."""
        rng, losses, step = np.random.default_rng(4), [], 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order, seen = rng.permutation(len(symbols)), []
            for at in range(0, len(order), batch):
                pick, step = order[at : at + batch], step + 1
                loss, found = self.gradient(symbols[pick].T, tags[pick].T)
                seen.append(loss)
                for name, slope in found.items():
                    slope = np.clip(slope, -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope**2
                    self.weights[name] -= (
                        rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                    ).astype(np.float32)
            losses.append(float(np.mean(seen)))
        return losses

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi); windows first."""
        scores, moves = self.scores(symbols.T)[0], self.weights["moves"]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(symbols.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(back) - 1, -1, -1):
            tags[:, t] = back[t][np.arange(len(tags)), tags[:, t + 1]]
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def windows_of(text: str) -> tuple[list[int], np.ndarray]:
    starts = window_starts(text)
    out = np.full((len(starts), WINDOW), TABLE[ord(" ")])
    for i, start in enumerate(starts):
        part = symbols_of(text[start : start + WINDOW])
        out[i, : len(part)] = part
    return starts, out


def train_tagger(texts: list[str]) -> Tagger | None:
    """A tagger that learnt from the pattern matches in these texts; None if they have no window."""
    symbols, tags = [], []
    for text in texts:
        starts, windows = windows_of(text)
        labels = np.zeros(len(text) + WINDOW, np.int64)
        for start, kind, end in pattern_spans(text):
            labels[start:end] = 2 + 2 * kind
            labels[start] = 1 + 2 * kind
        symbols.extend(windows)
        tags.extend(labels[start : start + WINDOW] for start in starts)
    if not symbols:
        return None
    tagger = Tagger()
    tagger.fit(np.array(symbols), np.array(tags))
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text, its windows reconciled."""
    cut = [windows_of(text) for text in texts]
    if not sum(len(starts) for starts, _ in cut):
        return [[] for _ in texts]
    symbols = np.concatenate([windows for _, windows in cut])
    tags = np.concatenate([tagger.decode(symbols[i : i + 1024]) for i in range(0, len(symbols), 1024)])
    out, at = [], 0
    for text, (starts, _) in zip(texts, cut):
        spans: list[Span] = []
        last = (-2, 0)  # place and kind of the tag before
        for i, start in enumerate(starts):
            begin = start if i == 0 or starts[i - 1] + WINDOW <= start else (start + starts[i - 1] + WINDOW) // 2
            end = start + WINDOW if i + 1 == len(starts) or starts[i + 1] >= start + WINDOW else (starts[i + 1] + start + WINDOW) // 2
            row = tags[at + i]
            for place in (np.flatnonzero(row[begin - start : min(end, len(text)) - start]) + begin).tolist():
                tag = int(row[place - start])
                kind = (tag - 1) // 2
                if tag % 2 == 0 and last == (place - 1, kind):
                    spans[-1] = (spans[-1][0], kind, place + 1)
                else:
                    spans.append((place, kind, place + 1))
                last = (place, kind)
        at += len(starts)
        out.append(spans)
    return out


def plausible(text: str, span: Span) -> bool:
    """Whether a span that only the tagger found has the least that its kind needs."""
    part = text[span[0] : span[2]]
    digits = len(NOT_DIGITS.sub("", part))
    return {
        "email": "@" in part and len(part) > 5,
        "ip": digits > 3 and part.count(".") == 3,
        "card": 12 <= digits <= 19,
        "phone": 9 <= digits <= 15,
    }[KINDS[span[1]]]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern matches, and these with what the tagger adds beside them."""
    base = [pattern_spans(text) for text in texts]
    marked = [i for i, text in enumerate(texts) if TRIGGER.search(text)] if tagger else []
    more = list(base)
    for i, spans in zip(marked, tagged_spans([texts[i] for i in marked], tagger)):
        new = [s for s in spans if plausible(texts[i], s) and all(s[2] <= b[0] or b[2] <= s[0] for b in base[i])]
        more[i] = sorted(base[i] + new)
    return list(zip(base, more))


def train_on_sample(docs: DataFrame, sample: int) -> Tagger | None:
    """A tagger trained on ``sample`` texts: those with the lowest hashes of id and text
    among the ones of up to ``TRAINING_LENGTH`` characters that hold a digit or an @."""
    short = F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_LENGTH)
    chosen = docs.where(short).select(F.xxhash64("doc_id", "text").alias("order"), "text")
    # Hashes alone settle which texts these are, so that only they reach the driver.
    last = chosen.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    rows = chosen.where(F.col("order") <= last).dropDuplicates(["order"]).collect()
    return train_tagger([row["text"] for row in sorted(rows, key=lambda row: row["order"])])


def find_personal_data(docs: DataFrame, sample: int = 1500) -> DataFrame:
    """Personal data in every text: ``doc_id``, ``base`` and ``spans``.

    ``base`` holds the pattern matches and ``spans`` these and what the tagger adds
    where no pattern matched, both ordered by start and kind.  A span has ``start``
    and ``end`` in characters (end exclusive) and its ``kind``, by its place in
    ``KINDS``.  The tagger trains on up to ``sample`` texts; all texts are searched
    whole.  Null and empty texts have no spans.  Repeated rows come out repeated; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_on_sample(docs, sample))
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))

    def column(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in found], span)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([text or "" for text in batch.column(1).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), column([base for base, _ in found]), column([spans for _, spans in found])],
                ["doc_id", "base", "spans"],
            )

    spans = "array<struct<start:long,kind:long,end:long>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, base {spans}, spans {spans}")


def mask_personal_data(docs: DataFrame, sample: int = 1500) -> DataFrame:
    """The documents with ``<kind>`` in place of each piece of personal data.

    All columns are kept, and ``n_chars``, if there is one, follows the text.  Texts
    without personal data, null ones included, stay as they are.  Spans that overlap
    become one placeholder.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else _masked(text, shared.value))

    shared = docs.sparkSession.sparkContext.broadcast(train_on_sample(docs, sample))
    rows = docs.select(F.struct("*").alias("_row"))
    marked = F.col("_row.text").rlike("[0-9@]")
    # Texts that cannot hold any are null on their way through Python.
    text = F.when(marked, mask(F.when(marked, F.col("_row.text")))).otherwise(F.col("_row.text"))
    return with_text(rows.select("_row", text.alias("_text")), docs.columns)


def _masked(text: str, tagger: Tagger | None) -> str:
    kept, at = [], 0
    for start, kind, end in all_spans([text], tagger)[0][1]:
        if start >= at:
            kept += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*kept, text[at:]])
