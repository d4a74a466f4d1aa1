"""Words that differ by one letter, found by walking a trie of all words level by level.

The trie is a table of edges: chains without a fork or an end are one edge with a
longer label.  All words start at its root.  In each round the states of all words
(what is left of the word, the node reached, and whether an edit was spent) are joined
with the edges below their nodes.  A word that reaches the end of another one with one
edit spent is its neighbour.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.tables import stored

# Letters are those of ASCII and Latin-1, with the two signs that stand among the latter.
LETTERS = "([A-Za-zÀ-ÿ]+)"


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of letters in every text, with the ``doc_id``; A to Z become small letters.  A null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS))).alias("word"))


def frequent_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The distinct words with at least so many letters and occurrences, and their number ``n``."""
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _prefixes(words: DataFrame) -> DataFrame:
    """Every prefix of every word: ``id`` names the word, ``node`` the prefix; ``next`` is the letter after it (-1: none)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = []
                for word in batch.column(0)[at : at + 1024].to_pylist():
                    name, nodes = xxhash.xxh64(seed=42), []  # as Spark's xxhash64
                    for letter in word:
                        nodes.append(name.intdigest())
                        name.update(letter.encode("utf-8", "surrogatepass"))
                    nodes.append(name.intdigest())
                    rows += zip([nodes[-1]] * len(nodes), range(len(nodes)), nodes, [*map(ord, word), -1])
                ids, places, nodes, letters = zip(*rows) if rows else ((), (), (), ())
                # The names are unsigned; Spark's longs are not.
                names = [pa.array([x - (x >> 63 << 64) for x in column], pa.int64()) for column in (ids, nodes)]
                arrays = [names[0], pa.array(places, pa.int32()), names[1], pa.array(letters, pa.int32())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "place", "node", "next"])

    return words.select("word").mapInArrow(scan, "id long, place int, node long, next int")


def _edges(words: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The trie: ``node``, ``child``, the ``label`` between them, whether a word ``ends`` at the child, and the ``letters`` after it.

    ``words`` has ``id`` and ``word``.  A node has at most as many children as there are letters.
    """
    forks = prefixes.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most"), F.min("place").alias("place"))
    kept = forks.where("least < 0 or least < most or place = 0").select("node", (F.col("least") < 0).alias("ends"))
    along = Window.partitionBy("id").orderBy("place")
    ways = prefixes.select("id", "place", "node").join(kept, "node")
    ways = ways.select("id", "node", "place", *(F.lead(c).over(along).alias(f"to_{c}") for c in ("node", "place", "ends")))
    # One word stands for all that share an edge.
    by = F.min(F.struct("id", "place", "to_place", "to_ends")).alias("by")
    edges = ways.where("to_node is not null").groupBy("node", F.col("to_node").alias("child")).agg(by)
    labelled = edges.join(words.withColumnRenamed("id", "_id"), F.col("by.id") == F.col("_id"))
    label = F.substring("word", F.col("by.place") + 1, F.col("by.to_place") - F.col("by.place"))
    edges = labelled.select("node", "child", label.alias("label"), F.col("by.to_ends").alias("ends"))
    after = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_list(F.left("label", F.lit(1))), "").alias("letters"))
    return edges.join(after, "child", "left").fillna("", ["letters"])


def _step(states: DataFrame, below: DataFrame, by_letter: DataFrame) -> DataFrame:
    """All states one edge further down; a state without an edit may spend it on the way.

    States that no edge can continue are left out, unless they end a word.  The edges of
    a node are few, so they are hashed and the many states need not be sorted.
    """
    rest, label = F.col("rest"), F.col("edge.label")
    size = F.length(label)

    def after(count: Column, spent: bool) -> Column:
        left = F.substring(rest, count + 1, F.length(rest))
        return F.struct("id", left.alias("rest"), F.col("edge.child").alias("node"), F.lit(spent).alias("spent"), F.col("edge.ends").alias("ends"))

    def goes_on(count: Column) -> Column:
        # Past the end of the word the next letter is empty, which every text contains.
        return F.contains("edge.letters", F.substring(rest, count + 1, F.lit(1))) & (F.col("edge.ends") | (F.length(rest) > count))

    def one_edit(count: Column) -> Column:
        return goes_on(count) & (F.length(rest) >= count) & (F.levenshtein(F.left(rest, count), label, 1) == 1)

    same = F.startswith(rest, label)
    # The letter dropped is the last one, or the last ones agree.
    dropped = (same | (F.substring(rest, size + 1, F.lit(1)) == F.right(label, F.lit(1)))) & one_edit(size + 1)
    replaced = (F.left(rest, size) < label) & one_edit(size)
    ways = F.array(F.when(same, after(size, False)), F.when(dropped, after(size + 1, True)), F.when(replaced, after(size, True)))
    fresh = states.where("not spent").join(below.hint("shuffle_hash"), "node").select("id", "rest", F.explode("edges").alias("edge"))
    fresh = fresh.select(F.explode(F.array_compact(ways)).alias("state")).select("state.*")
    spent = states.where("spent").withColumn("letter", F.left("rest", F.lit(1))).join(by_letter.hint("shuffle_hash"), ["node", "letter"])
    spent = spent.where(same & goes_on(size)).select(after(size, True).alias("state")).select("state.*")
    return fresh.unionByName(spent)


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of the distinct ``words`` that differ by one letter inserted, deleted or replaced.

    Each pair comes in both orders.  The words step down the trie together, in as many
    rounds as there are forks on the longest way.  A letter is only dropped from the
    longer word, and only replaced by a later one; the other direction is the mirror image.
    """
    words = words.select(F.xxhash64("word").alias("id"), "word")
    prefixes = stored(_prefixes(words), "prefixes")
    edges = stored(_edges(words, prefixes), "edges")
    below = edges.groupBy("node").agg(F.collect_list(F.struct("child", "label", "ends", "letters")).alias("edges"))
    by_letter = edges.select("node", F.left("label", F.lit(1)).alias("letter"), F.struct("child", "label", "ends", "letters").alias("edge"))

    states = words.select("id", F.col("word").alias("rest"), F.xxhash64(F.lit("")).alias("node"), F.lit(False).alias("spent"))
    pairs = words.select("id", F.col("id").alias("near")).limit(0)
    while not states.isEmpty():
        reached = stored(_step(states, below, by_letter), "states")
        pairs = pairs.unionByName(reached.where("spent and ends and rest = ''").select("id", F.col("node").alias("near")))
        states = reached.where("rest <> ''").drop("ends")
    found = pairs.unionByName(pairs.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct()
    others = words.select(F.col("id").alias("near"), F.col("word").alias("other"))
    named = found.join(words, "id").join(others, "near").select("word", F.col("other").alias("near"))
    return named.where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """Every word with the more frequent spelling that it is probably a slip of.

    ``words`` has distinct ``word``s and their number ``n``.  ``form`` is the neighbour
    (one letter inserted, deleted or replaced) with the largest ``n``, the first in code
    point order among equals, if it is at least ``dominance`` times as frequent; else
    null.  ``root`` follows the forms to the last one and is the word itself where there
    is none.  ``n_near`` counts the neighbours and ``form_n`` is the ``n`` of the form.
    """
    words = stored(words.select("word", "n"), "words")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = one_edit_neighbours(words).join(others, "near").groupBy("word")
    best = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("taken", -F.col("best.less") >= dominance * F.col("n"))
    variants = stored(
        judged.select(
            "word",
            F.when(F.col("taken"), F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("taken"), -F.col("best.less")).alias("form_n"),
        ),
        "variants",
    )
    # Each round doubles the length of the way; frequencies rise along it, so it is short.
    ways = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return variants.join(ways.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
