"""The operators applied to whole stored tables: one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmart.llm.collocations import collocations
from gapmart.llm.decontamination import benchmark_hits, covered_words
from gapmart.llm.html_text import extract_pages
from gapmart.llm.language import identify_languages
from gapmart.llm.minhash import shingle_duplicates
from gapmart.llm.packing import pack_documents
from gapmart.llm.quality_classifier import score_quality
from gapmart.llm.quality_rules import quality_counts
from gapmart.llm.simhash import near_duplicates
from gapmart.llm.suffix_dedup import removal_digests
from gapmart.llm.token_counts import section_tokens
from gapmart.llm.warc import archive_pages, page_id_of
from gapmart.session import drop_at_exit, fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), keep_ids=False)


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_counts(_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and kind of each record."""
    folder = fresh_path(spark, "warc")
    chunks = archive_pages(_table(spark, data_dir, "pages"), folder, with_content=False)
    drop_at_exit(spark, folder)
    return chunks.where("last").select(
        page_id_of("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"), "record_type", page_id_of("refers_to").alias("refers_to"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_table(spark, data_dir, "documents"), tokenizer_file())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = covered_words("ranges")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return removal_digests(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share most of their word shingles, for every document."""
    return shingle_duplicates(_table(spark, data_dir, "documents"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))
