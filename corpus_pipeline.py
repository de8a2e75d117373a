"""Prepare a text corpus for training: from documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is stored
before the next stage reads it.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmart.llm.decontamination import drop_contaminated
from gapmart.llm.packing import pack_documents
from gapmart.llm.quality_rules import keep_good
from gapmart.llm.queries import tokenizer_file
from gapmart.llm.simhash import drop_near_duplicates
from gapmart.llm.suffix_dedup import remove_repeats
from gapmart.sources.tables import stage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that they share."""
    kept = remove_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
