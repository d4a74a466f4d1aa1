"""Judging documents by how well models of trusted and of toxic text predict them.

The model of trusted text is a character model per language with interpolated, modified
Kneser-Ney smoothing.  That of toxic text starts from it and moves, context by context,
towards what toxic documents have there, so little toxic text is enough to learn from.
Counts, smoothing and the scoring of documents are joins on the n-gram, so no machine
needs to hold a whole model.

A few words repeated over and over, or the same signs after every word, are easy to
predict, so perplexity does not tell them from good text.  Their own n-grams do: they vary
far less than the length of the text and the language allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.ngrams import CLASSES, count_ngrams
from martwright.llm.tables import broadcast_if_small, stored

# Insults are a few characters in long normal prose; trigrams hardly tell them from it.
ORDER = 4
# So many characters of toxic text in a context weigh as much as the model of trusted text.
PRIOR = 1000


def document_ngrams(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``gram``, ``n`` and ``entropy`` of the texts, summed over rows of a batch that agree in the ``keys`` columns.

    The sum of ``entropy`` over all n-grams of a text, by its length, is the entropy of
    their distribution; for a text of millions of characters, the mean over its chunks.
    """
    types = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes, kinds = pd.factorize(pd.MultiIndex.from_frame(frame[keys]))
            names = kinds.to_frame(index=False)
            names.columns = keys
            for text, grams, counts in count_ngrams(frame["text"].tolist(), ORDER):
                entropy = counts * np.log(np.bincount(text, counts)[text] / counts)
                part = pd.DataFrame({"k": codes[text], "gram": grams, "n": counts, "entropy": entropy})
                if len(kinds) < len(frame):
                    part = part.groupby(["k", "gram"], as_index=False)[["n", "entropy"]].sum()
                columns = {k: names[k].take(part["k"]).to_numpy() for k in keys}
                yield pd.DataFrame({**columns, **part[["gram", "n", "entropy"]]})

    return docs.select(*keys, "text").mapInPandas(count, f"{types}, gram long, n long, entropy double")


def smoothed(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The log-probability of each n-gram: ``lang``, ``gram``, ``log_p``.

    ``counts`` has ``lang``, ``gram`` and ``n``, with 0 for n-grams that are to be
    scored but were not seen in trusted text.  The joins on n-grams are merge joins:
    stored n-grams compress twentyfold, so Spark, going by the size of their files,
    would send hundreds of megabytes through the driver.  The joins of each order are
    stored before the next order reads them: in one plan, Spark would start the
    shuffles of all orders at once, and the driver would hold the tasks of all of them.
    """
    if order == 0:
        return counts.select("lang", F.lit(0).cast("long").alias("gram"), F.lit(-1.0).alias("log_p")).distinct()
    below = CLASSES ** (order - 1)
    counts = counts.withColumns({"context": F.floor(F.col("gram") / CLASSES), "rest": F.col("gram") % below})
    seen = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    share = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))

    def discount(k: int) -> Column:
        exact = k - (k + 1) * share * F.try_divide(f"n{k + 1}", f"n{k}")
        return F.least(F.greatest(F.coalesce(exact, F.lit(k / 2)), F.lit(0.1)), F.lit(float(k))).alias(f"d{k}")

    contexts = counts.groupBy("lang", "context").agg(
        F.sum("n").alias("total"), seen[0].alias("once"), seen[1].alias("twice"), F.count_if(F.col("n") > 2).alias("more")
    )
    lower = counts.groupBy("lang", F.col("rest").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
    if order == 1:
        under = F.lit(1 / CLASSES)
        joined = counts
    else:
        under = F.exp("lower_log_p")
        lower = smoothed(stored(lower, "ngrams"), order - 1).select("lang", F.col("gram").alias("rest"), F.col("log_p").alias("lower_log_p"))
        joined = counts.join(lower.hint("merge"), ["lang", "rest"])
    joined = stored(joined.join(contexts.hint("merge"), ["lang", "context"]), "orders")
    by_lang = joined.groupBy("lang").agg(*(c.cast("double").alias(f"n{k}") for k, c in enumerate(seen, 1)))
    discounts = by_lang.select("lang", discount(1), discount(2), discount(3))
    joined = joined.join(F.broadcast(discounts), "lang")
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    left = F.col("d1") * F.col("once") + F.col("d2") * F.col("twice") + F.col("d3") * F.col("more")
    known = (F.greatest(F.col("n") - taken, F.lit(0.0)) + left * under) / F.col("total")
    return joined.select("lang", "gram", F.log(F.when(F.col("total") > 0, known).otherwise(under)).alias("log_p"))


def with_toxic_gain(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``gain``: how much likelier, as a logarithm, toxic text makes each n-gram of the model."""
    counts = counts.select("lang", "gram", "toxic", F.floor(F.col("gram") / CLASSES).alias("context"))
    totals = counts.groupBy("lang", "context").agg(F.sum("toxic").alias("total"))
    gain = F.log((F.col("toxic") / F.exp("log_p") + PRIOR) / (F.col("total") + PRIOR))
    gains = counts.join(totals.hint("merge"), ["lang", "context"])
    return model.join(gains.hint("merge"), ["lang", "gram"]).select("lang", "gram", "log_p", gain.alias("gain"))


def scores(docs: DataFrame, trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``trusted``, ``held_out``, ``perplexity`` per character, ``toxicity`` and ``variety`` of every document with text.

    ``trusted`` and ``toxic`` list, in ``doc_id``, the documents that the models learn
    from; a document in both is toxic.  One in four trusted documents is held out.
    """
    texts = docs.where("text <> ''").select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    marks = trusted.select("doc_id", F.lit(False).alias("toxic")).unionAll(toxic.select("doc_id", F.lit(True)))
    held_out = ~F.col("toxic") & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    known = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("held_out", held_out)
    flagged = texts.join(broadcast_if_small(known), "doc_id", "left").select(
        "doc_id",
        "lang",
        "text",
        F.coalesce(~F.col("toxic"), F.lit(False)).alias("trusted"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )
    learnt = F.when(F.col("toxic"), 2).when(F.col("trusted") & ~F.col("held_out"), 1).otherwise(0)
    counts = stored(
        document_ngrams(flagged.withColumn("learnt", learnt), ["lang", "learnt"])
        .groupBy("lang", "gram")
        .agg(*(F.sum(F.when(F.col("learnt") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "n"), (2, "toxic")))),
        "ngrams",
    )
    model = stored(with_toxic_gain(smoothed(counts.select("lang", "gram", "n")), counts), "model")
    # Languages as numbers keep the rows of the large join narrow.
    number = F.xxhash64("lang")
    grams = document_ngrams(texts.select("doc_id", number.alias("lang"), "text"), ["doc_id", "lang"])
    scored = grams.join(broadcast_if_small(model.withColumn("lang", number)), ["lang", "gram"])
    sums = [F.sum(F.col("n") * F.col(name)).alias(name) for name in ("log_p", "gain")]
    per_document = scored.groupBy("doc_id").agg(*sums, F.sum("n").alias("size"), F.sum("entropy").alias("entropy"))
    learnt_from = counts.where("n > 0").groupBy("lang").agg(
        (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("lang_entropy")
    )
    rows = flagged.groupBy("doc_id").agg(
        F.min("lang").alias("lang"), F.max("trusted").alias("trusted"), F.max("held_out").alias("held_out"), F.count("*").alias("rows")
    )
    # The sum of the gains strays with the root of the length; repeated rows do not make a text longer.
    toxicity = F.col("gain") / F.sqrt(F.col("size") * F.col("rows"))
    # No text can vary more than its length allows, and none does more than its language.
    most = F.least(F.log(F.col("size") / F.col("rows")), F.col("lang_entropy"))
    return per_document.join(rows.hint("merge"), "doc_id").join(F.broadcast(learnt_from), "lang", "left").select(
        "doc_id",
        "lang",
        "trusted",
        "held_out",
        F.exp(-F.col("log_p") / F.col("size")).alias("perplexity"),
        toxicity.alias("toxicity"),
        F.try_divide(F.col("entropy") / F.col("size"), most).alias("variety"),
    )


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    toxic: DataFrame | None = None,
    quantile: float = 0.99,
    slack: float = 1.5,
    spread: float = 2.33,
    sameness: float = 0.95,
) -> DataFrame:
    """Whether each document reads like trusted and not like toxic text, and does not just repeat itself.

    Returns ``doc_id``, ``perplexity``, ``limit``, ``toxicity``, ``toxicity_limit``, ``variety``,
    ``variety_limit`` and ``keep``.
    The limits of a language come from trusted documents that the models did not learn
    from: the ``quantile`` of their perplexities, times ``slack``, so that the tail of
    good text stays, and their mean toxicity plus ``spread`` standard deviations, which
    about one in a hundred of them exceeds.  If none was held out, the perplexities of
    all trusted ones serve; with fewer than two, toxicity has no limit.  Variety must reach
    what the ``quantile`` of all trusted documents reach, times ``sameness``.

    Documents without a language are judged as one more language.  A language without
    trusted documents has no limits, and its documents stay.  Null and empty texts have
    no perplexity and are not kept.  Repeated rows are judged alike; rows that share an
    id but not their text are judged together.  Other columns are not read.
    """
    toxic = trusted.limit(0) if toxic is None else toxic
    scored = stored(scores(docs, trusted, toxic), "scores")
    unseen = F.when(F.col("held_out"), F.col("toxicity"))
    limits = scored.where("trusted").groupBy("lang").agg(
        (
            F.coalesce(
                F.percentile_approx(F.when(F.col("held_out"), F.col("perplexity")), quantile, 10_000),
                F.percentile_approx("perplexity", quantile, 10_000),
            )
            * slack
        ).alias("limit"),
        (F.avg(unseen) + spread * F.stddev(unseen)).alias("toxicity_limit"),
        (F.percentile_approx("variety", 1 - quantile, 10_000) * sameness).alias("variety_limit"),
    )
    bounds = [("perplexity", "limit"), ("toxicity", "toxicity_limit"), ("variety_limit", "variety")]
    judged = scored.join(F.broadcast(limits), "lang", "left").select("doc_id", *(c for pair in bounds[:2] for c in pair), "variety", "variety_limit")
    within = [F.coalesce(F.col(low) <= F.col(high), F.lit(True)) for low, high in bounds]
    keep = F.col("perplexity").isNotNull() & within[0] & within[1] & within[2]
    return docs.select("doc_id").join(judged.hint("merge"), "doc_id", "left").withColumn("keep", keep)
