"""Language identification by character models with interpolated Kneser-Ney smoothing.

One trigram model per language is learnt from texts that carry their language.  All
models share one sorted array of n-grams, at most 2**24 of them by construction, with
a column of log-probabilities per language.  A text gets the language under which it
has the lowest cross-entropy per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.ngrams import CLASSES, count_ngrams
from martwright.llm.tables import stored

DISCOUNT = 0.75
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str | None) -> str:
    """The text in small letters, with one space for everything between words."""
    return NOT_LETTERS.sub(" ", text.lower()).strip() if text and LETTER.search(text) else ""


@dataclass
class LanguageModels:
    languages: list[str]
    grams: np.ndarray  # sorted trigrams seen in any language
    trigram: np.ndarray  # their log-probability per language
    leave: np.ndarray  # log-weight of the bigram model after each pair of characters
    bigram: np.ndarray  # log-probability of every bigram

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text under each language; infinite for empty texts."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for text, grams, counts in count_ngrams(texts):
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            known = self.grams[at] == grams
            logs = self.trigram[at]
            new = grams[~known]
            logs[~known] = self.leave[new // CLASSES] + self.bigram[new % CLASSES**2]
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[begin]] -= np.add.reduceat(logs * counts[:, None], begin, axis=0)
            length[text[begin]] += np.add.reduceat(counts, begin)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(length[:, None] > 0, total / length[:, None], np.inf)


def _interpolated(grams: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of n-grams given how often (or in how many contexts) each was seen, and the weight left to ``lower`` per context."""
    contexts = grams // CLASSES
    size = int(len(lower))
    total, kinds = np.zeros((size, counts.shape[1])), np.zeros((size, counts.shape[1]))
    np.add.at(total, contexts, counts)
    np.add.at(kinds, contexts, counts > 0)
    left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[contexts]
    return own + left[contexts] * lower[grams % size], left


def fit_models(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from the counts of the sorted trigrams, one column per language."""
    pairs, singles = np.arange(CLASSES**2), np.arange(CLASSES)
    before_pair, before_single = np.zeros((CLASSES**2, len(languages))), np.zeros((CLASSES, len(languages)))
    np.add.at(before_pair, grams % CLASSES**2, counts > 0)
    np.add.at(before_single, pairs % CLASSES, before_pair > 0)
    all_kinds = before_single.sum(axis=0)
    single = (np.maximum(before_single - DISCOUNT, 0) + DISCOUNT * (before_single > 0).sum(axis=0) / CLASSES) / np.maximum(all_kinds, 1)
    single = np.where(all_kinds > 0, single, 1 / CLASSES)
    pair, _ = _interpolated(pairs, before_pair, single)
    triple, leave = _interpolated(grams, counts, pair)
    return LanguageModels(languages, grams, np.log(triple), np.log(leave), np.log(pair))


def train_languages(texts: DataFrame) -> LanguageModels | None:
    """Models of all languages in ``texts`` (``text``, ``lang``); None if no row has both.

    Every character of every text is counted, in Spark.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            langs = frame["lang"].to_numpy()
            for text, grams, counts in count_ngrams([letters_of(t) for t in frame["text"]]):
                part = pd.DataFrame({"lang": langs[text], "gram": grams, "n": counts})
                yield part.groupby(["lang", "gram"], as_index=False)["n"].sum()

    rows = texts.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    if table.empty:
        return None
    table = table.pivot(index="gram", columns="lang", values="n").fillna(0).sort_index()
    return fit_models(list(table.columns), table.index.to_numpy(np.int64), table.to_numpy(np.float64))


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language of every row: ``doc_id``, ``lang_pred``, ``score``, ``entropy``.

    ``score`` is the weight of the language among all, from 0 to 1, and ``entropy``
    the nats per character under it.  A text that is null or has no letters is
    ``und`` with score 0, as is every text if there are no models.  Ties go to the
    language that sorts first.  Whole texts are read; other columns are not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for frame in frames:
            out = pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": UNKNOWN, "score": 0.0, "entropy": np.nan})
            texts = [letters_of(t) for t in frame["text"]]
            known = np.array([bool(t) and models is not None for t in texts], bool)
            if known.any():
                entropy = models.entropies([t for t in texts if t])
                best = entropy.argmin(axis=1)
                least = entropy.min(axis=1)
                out.loc[known, "lang_pred"] = np.array(models.languages, object)[best]
                out.loc[known, "score"] = 1 / np.exp(10 * (least[:, None] - entropy)).sum(axis=1)
                out.loc[known, "entropy"] = least
            yield out

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, entropy double"
    return docs.select("doc_id", "text").mapInPandas(predict, schema)


def with_rejection(predictions: DataFrame, reference: str, quantile: float = 0.999, slack: float = 1.1) -> DataFrame:
    """Add ``accepted``: whether a text is as close to its language as known texts are.

    ``reference`` is a condition that selects the rows to calibrate on.  The limit of
    a language is the ``quantile`` of their entropies times ``slack``.  Texts
    without a language are not accepted.
    """
    predictions = stored(predictions, "languages")
    limits = predictions.where(reference).groupBy(F.col("lang_pred").alias("_lang")).agg(
        (F.percentile_approx("entropy", quantile, 10_000) * slack).alias("_limit")
    )
    known = F.col("lang_pred") != UNKNOWN
    return predictions.join(F.broadcast(limits), F.col("lang_pred") == F.col("_lang"), "left").select(
        *predictions.columns, (known & F.coalesce(F.col("entropy") <= F.col("_limit"), F.lit(True))).alias("accepted")
    )
