"""From raw documents to packed training sequences.

Toxic documents go, then bad ones, then all but one of each group of equal texts and of near
duplicates. What is left is packed into sequences. Every stage is written as Parquet and read
again by the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import exact_dedup, near_dedup, packing, quality, toxicity
from reelhouse.llm.jobs import table, word_tokenizer
from reelhouse.llm.membership import split_by_membership
from reelhouse.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below 0.7."""
    lexicon = toxicity.fitted_lexicon(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(lexicon) < 0.7)


def without_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.5."""
    model = quality.fitted_model(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _kept(docs, exact_dedup.exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return _kept(docs, near_dedup.near_duplicates(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_bad),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Rows of ``docs`` that a decision per row (``doc_id``, ``kept``) keeps; of rows that repeat id and text, one."""
    by_id = materialize(decided.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")), "decisions")
    changed = by_id.where("NOT kept OR rows > 1")
    # Most rows are not concerned and stay where they are.
    concerned, rest = split_by_membership(docs, "doc_id", changed.select("doc_id"))
    other = changed.select(F.col("doc_id").alias("changed_id"), "kept")
    concerned = concerned.join(other, concerned["doc_id"].eqNullSafe(other["changed_id"]), "left").where("kept IS NULL OR kept")
    once = concerned.where("kept").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return rest.union(concerned.where("kept IS NULL").select(docs.columns)).union(once)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
