"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the one before it kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import remove_passages
from martwright.llm.packing import pack_documents, packed_texts
from martwright.llm.personal import mask_personal_data
from martwright.llm.quality import judge_quality
from martwright.llm.queries import toxic_documents, trusted_documents
from martwright.llm.simhash import first_of_each_group
from martwright.llm.tables import broadcast_if_small, read_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted, not like toxic text of their language."""
    labels = read_table(spark, folder, "labels")
    verdicts = judge_quality(docs, trusted_documents(labels), toxic_documents(labels))
    rejected = broadcast_if_small(verdicts.where("not keep").select(F.col("doc_id").alias("_rejected")))
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return first_of_each_group(docs)


def remove_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_passages(docs, read_table(spark, folder, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a placeholder for each piece of personal data."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its text and its place in a training sequence."""
    return packed_texts(docs, pack_documents(docs))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark", remove_test_passages),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
