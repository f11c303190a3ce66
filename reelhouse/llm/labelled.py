"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents taken of each class, and the longest text taken, in characters.
DOCUMENTS_PER_CLASS = 2000
LONGEST_TEXT = 20_000


def held_out(doc_id):
    """Whether a document's labels are kept for measuring: crc32 of its id as text leaves 1 on division by 3."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = DOCUMENTS_PER_CLASS, longest: int = LONGEST_TEXT
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels to fit a classifier on: the rows of each class with the smallest id hashes, none held out.

    An id gives one text (its first in order), however often it is repeated, so the sample never outgrows its bound.
    """
    open_rows = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = open_rows.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class small rows.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") <= longest)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toPandas()
        .sort_values(["doc_id", "text", "label"])
    )
    return rows["text"].tolist(), rows["label"].tolist()
