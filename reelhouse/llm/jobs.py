"""Runnable jobs over a folder of text tables: each takes ``(spark, folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import bpe, exact_dedup, importance, knn_join, near_dedup, packing, page_text, quality, toxicity, url_filter, warc_zip
from reelhouse.session import scratch_path


#: Verdicts for hosts, subdomains and paths; the longest fitting rule wins.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


#: Rows that Python workers get at once. Documents can be long, and Spark's default of 10,000 costs memory.
ROWS_AT_ONCE = "1000"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the vocabulary with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests."""
    return bpe.round_trip(table(spark, folder, "documents"), word_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), word_tokenizer()).drop("piece_ids")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of texts that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.fitted_lexicon(docs, table(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    return quality.quality(docs, quality.fitted_model(docs, table(spark, folder, "labels")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked, by rule or by the url model."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES, url_filter.fit_model(url_filter.labelled_urls(spark)))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all others."""
    vectors = table(spark, folder, "embeddings")
    return knn_join.best_matches(vectors.where("vec_id % 20 = 0"), vectors)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC packages and read back from them."""
    packages = scratch_path(spark, "web-archives")
    warc_zip.write_archives(table(spark, folder, "pages"), packages)
    return warc_zip.read_archives(spark, packages).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document weighed by its likeness to the benchmark texts; a tenth of those with 20 words or more is drawn."""
    return importance.importance_sample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
