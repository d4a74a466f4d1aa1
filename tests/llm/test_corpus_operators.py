"""The corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import quality, simhash
from martwright.llm.components import connected_components
from martwright.llm.decontamination import find_passages, remove_passages, words_of
from martwright.llm.language import identify_languages, train_languages
from martwright.llm.ngrams import count_ngrams
from martwright.llm.packing import fill_bins, pack_documents, packed_texts
from martwright.llm.personal import KINDS, find_personal_data, luhn, mask_personal_data, tagged_spans, train_tagger
from martwright.llm.quality import judge_quality, smoothed, with_toxic_gain
from martwright.llm.queries import packed_documents
from martwright.llm.sharding import shuffle_into_shards, write_shards
from martwright.llm.simhash import anchors, fingerprint, first_of_each_group, linked_fingerprints, near_duplicates
from martwright.llm.substrings import without_repeats
from martwright.llm.tables import stored
from martwright.llm.topk import top_scores, whole_vectors
from martwright.llm.webpages import extract_pages, main_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, record string, _row int, shard int, fingerprint string"


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioustrnl") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [invented(i, 60) for i in range(12)]
    return [*base, base[0], base[0], base[1] + " more", base[2][:200] + base[3][:300], None, "", " \n", "é" * 60, "word", "ab " * 3000, invented(99, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Repeated and null texts, and columns named like those that operators make."""
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else "hot", None, "r", i, None, "f") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def test_bins_hold_neither_two_of_a_source_nor_two_copies():
    draw = np.random.default_rng(1)
    lengths = np.sort(draw.integers(1, 60, 400))[::-1]
    sources, clusters = draw.integers(0, 70, 400), draw.integers(0, 90, 400)
    chosen = fill_bins(lengths, sources, clusters, 100)
    room: dict[int, int] = {}
    for i, to in enumerate(chosen):
        # No compatible bin was tighter than the one chosen.
        fits = {
            b: r for b, r in room.items()
            if r >= lengths[i] and all(sources[j] != sources[i] and clusters[j] != clusters[i] for j in np.flatnonzero(chosen[:i] == b))
        }
        assert room.get(to, 100) == min(fits.values(), default=100)
        assert to in fits or not fits and to not in room
        room[to] = room.get(to, 100) - lengths[i]
    assert min(room.values()) >= 0


def test_packing_round_trip(docs, texts):
    rows = packed_texts(docs, pack_documents(docs, 1000), 1000).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        assert "".join(r["text"] for r in rows if r["doc_id"] == i) == (text or "")


def test_near_copies_do_not_share_a_sequence(spark, scratch):
    texts = [invented(i // 2, 400) + " more" * (i % 2) for i in range(24)]
    docs = spark.createDataFrame([(i, t, f"source {i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    group = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert len(set(group.values())) < 18
    placed = [(r["sequence_id"], group[r["doc_id"]]) for r in packed_documents(spark, scratch).collect()]
    assert len(placed) == len(set(placed)) == 24


@pytest.mark.parametrize("window", [3, 10])
def test_passages_match_a_plain_search(spark, docs, texts, window):
    items = [(1, " ".join(texts[0].split()[5:30]).upper()), (2, "word"), (3, " ".join(texts[5].split()[:12])), (4, None), (5, "!"), (6, texts[0])]
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, which = words_of((texts[row["doc_id"]] or "").encode()), set(), set()
        for item, text in items:
            sought = words_of((text or "").encode())
            size = min(window, len(sought))
            for at in range(len(sought) - size + 1) if size else ():
                for place in range(len(words) - size + 1):
                    if words[place : place + size] == sought[at : at + size]:
                        hit |= set(range(place, place + size))
                        which.add(str(item))
        assert {w for s in row["spans"] for w in range(s["start"], s["end"])} == hit
        assert row["items"] == sorted(which)


def test_passages_are_cut_out(spark, docs, texts):
    item = " ".join(texts[5].split()[10:25])
    cleaned = remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert cleaned.columns == docs.columns
    after = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert after[5] == texts[5].replace(item + " ", "")
    assert {i: t for i, t in after.items() if i != 5} == {i: t for i, t in enumerate(texts) if i != 5}


def test_rows_that_lack_or_share_an_id_are_told_apart_by_their_text(spark, texts):
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[0]), (7, texts[2] + " " + texts[3]), (7, texts[4]), (8, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    item = " ".join(texts[3].split()[:20])
    cleaned = remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    expected = [(i, t.replace(item + " ", "")) for i, t in rows]
    assert sorted(map(str, map(tuple, cleaned.collect()))) == sorted(map(str, expected))
    kept = first_of_each_group(docs.where("doc_id is null or doc_id > 7")).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts[:2])


def test_quality_keeps_good_text(spark):
    good = [(i, invented(i, 80), "en") for i in range(40)]
    bad = [(100 + i, "".join(random.Random(i).choice("#$%XQZ{}|") for _ in range(300)), "en") for i in range(5)]
    docs = spark.createDataFrame([*good, *bad, (200, None, "en"), (201, "unjudged", "fr")], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in judge_quality(docs, docs.where("doc_id < 30").select("doc_id")).where("keep").collect()}
    assert kept == {*range(40), 201}


def test_model_joins_send_no_ngrams_through_the_driver(spark):
    """Stored n-grams compress so well that their files say little about the rows of a join."""
    counts = spark.range(300).selectExpr("'en' AS lang", "id * 70001 AS gram", "id % 5 AS n", "id % 3 AS toxic")
    plan = with_toxic_gain(smoothed(counts), counts)._jdf.queryExecution().executedPlan().toString()
    # One row per language is all that may be broadcast.
    assert {re.sub(r"#\d+", "", keys) for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)} == {"lang"}
    assert "SortMergeJoin" in plan


def test_model_is_built_one_order_at_a_time(monkeypatch, spark):
    """Spark starts all shuffles of a plan that wait for nothing at once, and the driver holds their tasks."""
    plans = []

    def watched(frame, purpose):
        plans.append((purpose, frame._jdf.queryExecution().executedPlan().toString()))
        return stored(frame, purpose)

    monkeypatch.setattr(quality, "stored", watched)
    docs = spark.createDataFrame([(i, invented(i, 20), "en") for i in range(8)], "doc_id long, text string, lang string")
    judge_quality(docs, docs.where("doc_id < 6").select("doc_id"))
    models = [plan for purpose, plan in plans if purpose in ("orders", "model")]
    assert len(models) == quality.ORDER + 1
    assert max(len(re.findall(r"Exchange hashpartitioning", plan)) for plan in models) <= 6
    # One row per language is all that may be broadcast.
    assert {re.sub(r"#\d+", "", keys) for plan in models for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)} == {"lang"}


def test_ngrams_are_counted_few_texts_at_once_and_long_texts_whole():
    texts = ["a b c d e " * 100] * 600 + ["x y z " * 100_000]
    parts = [(set(text.tolist()), int(counts.sum())) for text, _, counts in count_ngrams(texts)]
    assert sum(size for _, size in parts) == sum(map(len, texts))
    assert max(size for found, size in parts if 600 not in found) < 300_000
    assert sum(600 in found for found, _ in parts) == 1


def test_quality_rejects_texts_that_only_repeat_themselves(spark):
    """The texts are made up: good ones, and ones that repeat a few of their words; ids 900 and up are the latter."""
    long = " ".join(invented(i, 150) for i in range(500, 540))
    rows = [(i, invented(i, 150), "en") for i in range(100)] + [(101, long, "en"), (102, "a", "en")]
    for i in range(20):
        word, other = invented(i, 150).split()[:2]
        rows.append((900 + i, f"{word} " * (10 + 50 * i) + f"{other} " * 20, "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = judge_quality(docs, docs.where("doc_id < 60").select("doc_id")).collect()
    assert {r["doc_id"] for r in found if r["keep"]} - {102} == {*range(100), 101}
    # A repeated row has the same verdict, wherever its copies lie.
    twice = judge_quality(docs.unionAll(docs.where("doc_id IN (70, 910)")).repartition(5), docs.where("doc_id < 60").select("doc_id"))
    alone = {r["doc_id"]: round(r["variety"], 9) for r in found if r["doc_id"] in (70, 910)}
    assert [round(r["variety"], 9) for r in twice.where("doc_id IN (70, 910)").orderBy("doc_id").collect()] == [alone[70]] * 2 + [alone[910]] * 2


def test_quality_rejects_insults_in_normal_prose(spark):
    """The insults are made up for the test, and so is the prose around them."""

    def toxic(seed: int) -> str:
        words = invented(seed, 150).split()
        for at in range(0, 150, 30):
            words[at] = ("blockhead", "numpty")[at // 30 % 2]
        return " ".join(words)

    rows = [*((i, invented(i, 150), "en") for i in range(200)), *((1000 + i, toxic(1000 + i), "en") for i in range(60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted, marked = docs.where("doc_id < 150").select("doc_id"), docs.where("doc_id between 1000 and 1039").select("doc_id")
    kept = {r["doc_id"] for r in judge_quality(docs, trusted, marked).where("keep").collect()}
    assert not kept & set(range(1040, 1060))
    assert len(kept & set(range(150, 200))) >= 47
    repeated = judge_quality(docs.unionAll(docs.where("doc_id = 160")), trusted, marked).where("doc_id = 160").collect()
    alone = judge_quality(docs, trusted, marked).where("doc_id = 160").first()
    assert [round(r["toxicity"], 9) for r in repeated] == [round(alone["toxicity"], 9)] * 2


def test_shards_are_even_and_complete(docs, texts):
    rows = shuffle_into_shards(docs, F.lit(1000), shards=5, bucket_bytes=4000).collect()
    assert sorted(r["record"]["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    lost = shuffle_into_shards(docs.withColumn("doc_id", F.lit(None).cast("long")), F.lit(1000), shards=5, bucket_bytes=4000).collect()
    assert sorted(map(str, (r["record"]["text"] for r in lost))) == sorted(map(str, texts))
    assert len({(r["shard"], r["slot"]) for r in lost}) == len(texts)


def test_written_shards_hold_the_shuffled_records(docs, scratch):
    shuffled = shuffle_into_shards(docs, F.lit(1000), shards=3, bucket_bytes=4000)
    found = write_shards(shuffled, f"{scratch}/shards").collect()
    assert sorted(found, key=str) == sorted(shuffled.collect(), key=str)
    assert sorted(name for name in os.listdir(f"{scratch}/shards") if name.startswith("shard=")) == ["shard=0", "shard=1", "shard=2"]


def test_fingerprints_within_reach_share_an_anchor():
    draw = random.Random(2)
    for _ in range(40):
        value = draw.getrandbits(63)
        for bits in ([], [draw.randrange(63)], draw.sample(range(63), 2)):
            other = value ^ sum(1 << b for b in bits)
            _, own, nearest = anchors(np.array([value]), 2)
            _, reached, _ = anchors(np.array([other]), 2)
            assert set(own[nearest]) <= set(reached)


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = [fingerprint(None if t is None else t.encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    assert {r["doc_id"] for r in first_of_each_group(docs).collect()} == set(group)


def test_near_duplicate_joins_send_no_side_through_the_driver(spark, docs):
    """However small the files look, a fingerprint has dozens of copies, and copied texts compress to almost nothing."""
    distinct = spark.range(50).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    for frame in (linked_fingerprints(distinct), near_duplicates(docs)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_first_copies_are_found_without_a_broadcast(monkeypatch, docs):
    plans = {}

    def watched(frame, purpose):
        plans[purpose] = frame._jdf.queryExecution().executedPlan().toString()
        return stored(frame, purpose)

    monkeypatch.setattr(simhash, "stored", watched)
    first_of_each_group(docs)
    assert plans["copies"].count("SortMergeJoin") == 2 and "Broadcast" not in plans["copies"]


def test_different_texts_with_one_id_are_no_copies(spark, texts):
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (7, texts[1].upper()), (9, texts[1]), (3, texts[2]), (7, texts[2])]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"].lower()) for r in kept) == sorted([(7, texts[0]), (7, texts[1]), (3, texts[2])])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_repeated_strings_match_a_plain_search(docs, texts):
    seen: set[bytes] = set()
    for row in without_repeats(docs).orderBy("doc_id").collect():
        text = (texts[row["doc_id"]] or "").encode()
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            if string in seen:
                covered[at : at + 100] = True
            seen.add(string)
        assert row["kept"] == bytes(np.frombuffer(text, np.uint8)[~covered])
        assert row["n_bytes"] == len(text)


def test_rows_that_lack_or_share_an_id_lose_nothing_to_their_copies(spark, texts):
    """Copies with one id stay; a text that comes under two ids stays once."""
    long = texts[:5]
    rows = [(None, long[0]), (None, long[0]), (None, long[1]), (7, long[2]), (7, long[2]), (8, long[3]), (8, long[4]), (9, long[2]), (10, None)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in found)
    assert kept == sorted((str(i), "" if i in (9, 10) else t) for i, t in rows)

    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("hot"))
    packed = packed_texts(docs, pack_documents(docs, 100), 100).orderBy("position").collect()
    assert sum(len(r["text"]) for r in packed) == sum(len(t or "") for _, t in rows)
    assert all(len(r["text"]) == r["length"] for r in packed)


def test_repeated_vectors_are_asked_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5]), (2, [0.25]), (None, [9.0])]
    found = top_scores(whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), F.col("vec_id") == 0, 2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 32768), (0, 2, 1, 32768)]


def test_top_scores_match_all_products(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.004]) for _ in range(4)]) for i in range(60)] + [(60, None), (61, [None, 1.0]), (62, [float("nan")])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r["vec_id"]: r["vector"] for r in vectors.collect()}
    assert set(whole) == set(range(60))
    expected = set()
    for query in range(0, 60, 20):
        scores = sorted((-int(np.dot(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_scores(vectors, F.col("vec_id") % 20 == 0).collect()} == expected
    assert top_scores(vectors.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_languages_of_unseen_texts(spark):
    def written(seed: int, letters: str) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(30))

    known = [(i, written(i, "abcdef"), "aa") for i in range(20)] + [(i, written(i, "defghé"), "bb") for i in range(20, 40)]
    models = train_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, written(77, "abcdef")), (2, written(78, "defghé")), (3, None), (4, "12 %")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(asked, models).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_languages(asked, None).where("lang_pred = 'und'").count() == 4


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><nav><a>Home</a></nav>"
        "<article><h1>A &amp; B</h1><p>One <b>long</b>\n line<script>x('</p>')</script> of text.<p class=ad>Buy!<p>Two&nbsp;lines<br>here"
        "<div id=comments><p>First!</div></article><footer>(c)</footer>"
    )
    assert main_text(page) == "A & B\nOne long line of text.\nTwo lines here"
    assert main_text("<div class=menu>x</div><p>No article here, but a paragraph.</p><form>Name<input></form>") == "No article here, but a paragraph."
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    assert [r["n_chars"] for r in extract_pages(rows).orderBy("page_id").collect()] == [len(main_text(page)), 0, 0]


def test_pages_without_telling_names_are_cut_by_their_smoothed_ratios(monkeypatch):
    """A lone long line between menus is no content; short lines among long ones are."""
    menu = "<div>" + "".join(f"<div><a href=x>Link {i}</a></div>" for i in range(8)) + "</div>"
    lone = "<div><div>Made-up notice of a hundred letters and more that stands alone between two lists of links here.</div></div>"
    long = "<p>" + "A sentence of the text that goes on for a while. " * 5
    page = f"<body>{menu}{lone}{menu}<div><p>Short start.{long * 3}<p>Short.{long * 3}<p>The end.</div>{menu}"
    found = main_text(page).split("\n")
    assert (len(found), found[0], found[-1]) == (9, "Short start.", "The end.")
    monkeypatch.setattr("martwright.llm.webpages.SPREAD", 0.01)
    assert "notice" in main_text(page)


def test_open_heads_and_telling_parts_of_names_lose_no_text():
    assert main_text("<html><head><title>T</title><meta charset=x><body><p>All of the text.") == "All of the text."
    assert main_text("<head><title>T</title>Text right after.") == "Text right after."
    assert main_text("<article><p class='search-results-study'>On search.</p><p class='lead ad'>Buy</p><div class=ad-box>Buy</div></article>") == "On search."


def private_text(seed: int) -> tuple[str, str]:
    """A text with one made-up address or number, and that piece."""
    draw = random.Random(seed)
    digits = "".join(draw.choice("0123456789") for _ in range(15))
    card = next(digits + c for c in "0123456789" if luhn(digits + c))
    piece = draw.choice([f"{invented(seed, 1)}@mail.example.com", f"10.{seed % 200}.3.44", card, f"+1 ({seed % 900 + 100}) 555-0123"])
    return f"{invented(seed, 12)} {piece} {invented(seed + 1, 12)} 12 {invented(seed + 2, 3)}", piece


def test_personal_data_is_found_and_masked(spark):
    made = [private_text(seed) for seed in range(30)]
    rows = [*((i, text) for i, (text, _) in enumerate(made)), (50, None), (51, ""), (52, "1.2.3.999 and 4111 1111 1111 1112")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in find_personal_data(docs, sample=5).collect():
        base = [rows[row["doc_id"]][1][s["start"] : s["end"]] for s in row["base"]] if row["doc_id"] < 30 else row["base"]
        assert base == ([made[row["doc_id"]][1]] if row["doc_id"] < 30 else [])
        assert {tuple(s) for s in row["base"]} <= {tuple(s) for s in row["spans"]}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, sample=5).collect()}
    assert masked[50] is None and masked[51] == ""
    assert all(piece not in masked[i] and any(f"<{kind}>" in masked[i] for kind in KINDS) for i, (_, piece) in enumerate(made))


def test_tagger_learns_held_out_spans():
    tagger = train_tagger([private_text(seed)[0] for seed in range(1000, 1700)])
    made = [private_text(seed) for seed in range(5000, 5100)]
    found = tagged_spans([text for text, _ in made], tagger)
    right = sum(any(text[a:b] == piece for a, _, b in spans) for (text, piece), spans in zip(made, found))
    assert right >= 80


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        pack_documents(none), find_passages(none, items), remove_passages(none, items), judge_quality(none, none), near_duplicates(none),
        shuffle_into_shards(none, F.lit(1)), without_repeats(none), find_personal_data(none), mask_personal_data(none),
        identify_languages(none, train_languages(none)),
        top_scores(whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")), F.col("vec_id") == 0),
    ):
        assert result.count() == 0
