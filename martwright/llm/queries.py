"""Each operator over a folder of tables, with production settings: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import covered_words, find_passages
from martwright.llm.language import identify_languages, train_languages, with_rejection
from martwright.llm.lines import judge_lines, learn_lines
from martwright.llm.packing import near_copies, pack_documents
from martwright.llm.personal import KINDS, find_personal_data
from martwright.llm.quality import judge_quality
from martwright.llm.sharding import shuffle_into_shards, write_shards
from martwright.llm.simhash import near_duplicates
from martwright.llm.substrings import without_repeats
from martwright.llm.tables import read_table
from martwright.llm.topk import top_scores, whole_vectors
from martwright.llm.webpages import extract_pages
from martwright.session import scratch_folder


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, near=near_copies(docs))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat benchmark items, and which items those are."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = covered_words("spans")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, from the files of a global shuffle into 24 even shards."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    shuffled = shuffle_into_shards(read_table(spark, folder, "documents"), size)
    shuffled = write_shards(shuffled, scratch_folder(spark, "shards"))
    text = F.coalesce("record.text", F.lit(""))
    return shuffled.select(
        "record.doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_scores(whole_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what remains without 100-byte strings that occur earlier in the corpus."""
    length = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that people have marked as good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def toxic_documents(labels: DataFrame) -> DataFrame:
    """The documents that people have marked as toxic."""
    return labels.where("toxic = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores under models of trusted and of toxic text, and the verdict, for every document."""
    labels = read_table(spark, folder, "labels")
    return judge_quality(read_table(spark, folder, "documents"), trusted_documents(labels), toxic_documents(labels))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    judged = with_rejection(found.withColumn("held_out", held_out), "not held_out")
    return judged.select("doc_id", "held_out", "lang_pred", "score", "entropy", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts per kind, and where each piece stands."""

    def listed(column: str) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        parts = F.transform(column, lambda s: F.concat_ws(":", F.get(kinds, s["kind"].cast("int")), s["start"], s["end"]))
        return F.array_join(parts, ",")

    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, F.lit(k).cast("long")))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    digest = F.sha2(listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed("spans").alias("spans"))


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are mostly content."""
    docs = read_table(spark, folder, "documents")
    return judge_lines(docs, learn_lines(docs, read_table(spark, folder, "labels")))
