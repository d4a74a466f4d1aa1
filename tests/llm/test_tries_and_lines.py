"""The conversation trie, spelling variants and line labels against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from martwright.llm.conversations import conversation_trie, turn_keys
from martwright.llm.lines import COUNTS, N_FEATURES, LineLabeller, describe_lines, judge_lines, learn_lines, train_labeller
from martwright.llm.queries import line_verdicts
from martwright.llm.spelling import frequent_words, one_edit_neighbours, spelling_variants, words_of

# --- conversations: made-up chat turns of a few letters -----------------------------------


def chats() -> list[tuple]:
    """Conversations with common openings, equal ones, repeated rows, and nulls in every column but the id."""
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(1, 7)):
            text = "hot" if turn < 2 and conv % 3 else draw.choice(["a", "b", "é", ""])
            rows.append((conv, turn, "user" if turn % 2 else "assistant", text, "extra"))
    rows += [(70, None, None, None, None), (70, None, None, None, None), (70, 3, "user", None, None), (71, 0, "user", "x" * 300_000, None)]
    return rows + [(72, 0, "user", "a", None)] * 3


def plain_trie(rows: list[tuple], members: set[int]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(turns[conv])] for conv in members}
    convs, children, leaves, saved = defaultdict(list), defaultdict(set), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            convs[tuple(path[:depth])].append(conv)
    for node in convs:
        if node:
            children[node[:-1]].add(node)
    for node, inside in convs.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, inside in convs.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(paths[c]) == len(node))
        above = min(convs[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(inside), len(node), above, len(inside), len(children[node]) if node in children else 0, leaves[node], saved[node], digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [2, 25, 10_000])
def test_conversation_trie_is_the_same_however_it_is_cut(spark, shard_turns):
    rows = chats()
    keys = turn_keys(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    members = {r[0] for r in rows} | {500, 501}
    named = spark.createDataFrame([(m,) for m in members], "conv_id long")
    found = conversation_trie(keys, named, shard_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(rows, members)


def test_no_conversations_have_no_trie(spark):
    keys = turn_keys(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversation_trie(keys).collect() == []


# --- spelling ------------------------------------------------------------------------------


def plain_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_neighbours_are_all_words_one_letter_away(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))) for _ in range(250)}
    words |= {"a" * n for n in range(1, 12)} | {"z" * 5000, "z" * 4999, "z" * 2000 + "y" + "z" * 2999}
    found = one_edit_neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == {(a, b) for a in words for b in words if plain_near(a, b)}


def test_forms_are_much_more_frequent_neighbours_and_roots_the_last_ones(spark):
    counts = {"letter": 500, "lettr": 90, "lettre": 90, "ettr": 10, "ettrx": 2, "other": 7, "othar": 7, "bat": 50, "cat": 50, "at": 9}
    found = {r["word"]: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: r["form"] for w, r in found.items() if r["form"]} == {"lettr": "letter", "ettr": "lettr", "ettrx": "ettr", "at": "bat"}
    assert [found[w]["root"] for w in ("ettrx", "ettr", "letter", "other")] == ["letter", "letter", "letter", "other"]
    assert (found["lettr"]["n_near"], found["lettr"]["form_n"], found["bat"]["n_near"], found["letter"]["n_near"]) == (3, 500, 2, 1)


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Straße, É×b It's LONG"), (2, None), (3, ""), (4, "12 34"), (4, "Straße")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    assert Counter(r["word"] for r in words_of(docs).collect()) == {"straße": 2, "É×b": 1, "it": 1, "s": 1, "long": 1}
    assert [tuple(r) for r in frequent_words(words_of(docs), 6, 2).collect()] == [("straße", 2)]
    assert spelling_variants(frequent_words(words_of(docs.limit(0)))).collect() == []


# --- lines ---------------------------------------------------------------------------------


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark):
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "é ü | a b\n\n x \n x \nx", "w " * 40_000, "# a\n# a\r\n# a\n", "one two", "𝒳𝒴 a b 𝒳𝒴 a b"]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(1, "", 5), (None, "a b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    found = judge_lines(docs, LineLabeller(np.zeros(N_FEATURES), np.zeros((2, 2)))).collect()
    assert sorted((tuple(r[c] for c in ["doc_id", *COUNTS]) for r in found), key=repr) == sorted(((i, *plain_counts(t)) for i, t, _ in rows), key=repr)
    assert all(r["base_failed"] and not r["kept"] for r in found)


def test_labels_are_the_best_sequence():
    draw = np.random.default_rng(2)
    for _ in range(30):
        labeller = LineLabeller(draw.normal(size=N_FEATURES), draw.normal(size=(2, 2)))
        features = draw.normal(size=(7, N_FEATURES))
        scores = features @ labeller.weights

        def total(labels):
            return sum(s for s, label in zip(scores, labels) if label) + sum(labeller.links[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(labeller.content(features).astype(int)) == max(product((0, 1), repeat=7), key=total)


def test_training_learns_looks_and_links():
    """Lines that look like nothing take the label of their neighbours."""
    clear, dull = np.zeros((2, N_FEATURES)), np.zeros(N_FEATURES)
    clear[0, 1], clear[1, 1] = -1, 1
    texts = [np.array([clear[label], dull, dull, clear[label]]) for label in (0, 1)] * 20
    labeller = train_labeller(texts, [np.full(4, label) for label in (0, 1)] * 20)
    assert labeller.content(texts[0]).tolist() == [False] * 4 and labeller.content(texts[1]).tolist() == [True] * 4
    assert labeller.links[0, 0] > labeller.links[0, 1] and labeller.links[1, 1] > labeller.links[1, 0]


def test_held_out_documents_are_judged_as_people_did(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen = labels.where("doc_id % 2 = 0")
    judged = judge_lines(docs, learn_lines(docs, seen)).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    right = [r["kept"] == (r["quality"] == 1) for r in judged]
    assert len(right) > 100 and sum(right) / len(right) > 0.98
    assert min(r["quality"] for r in judged) == 0


def test_without_labels_only_the_counts_decide(spark, scratch):
    text = " ".join(f"word{i}" for i in range(60))
    spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
    assert {r["doc_id"]: r["kept"] for r in line_verdicts(spark, scratch).collect()} == {1: True, 2: False}
    assert len(describe_lines([b"a", b"a b"])) == 2
