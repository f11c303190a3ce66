"""Draw documents that resemble a target collection, by importance resampling on hashed word features.

Features of documents and target are counted in a fixed number of buckets. A document's weight
is the mean logarithm of how much more likely its features are in the target. Adding Gumbel
noise to the weights and taking the highest scores draws without replacement, in proportion to
the weights. The noise comes from a hash of the id, so a draw can be repeated.

Words are found on UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks all other ASCII
signs but digits, and ``bytes.split`` does the rest. A run of words gets its checksum by going on
from that of the run before, so longer runs cost no joining.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

#: By byte: letters in lower case, digits and all bytes beyond ASCII as they are, anything else blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def feature_hashes(text: bytes | None, longest: int = 1) -> tuple[int, list[int]]:
    """The number of words, and the checksum of each run of 1 to ``longest`` consecutive words joined by one space."""
    words = (text or b"").translate(WORD_BYTES).split()
    found = runs = [*map(crc32, words)]
    for more in range(1, longest):
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[more:])]
        found = found + runs
    return len(words), found


def bucket_counts(texts: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                hashes = Counter(feature_hashes(text.as_py(), longest)[1])
                np.add.at(totals, np.fromiter(hashes.keys(), np.int64, len(hashes)) % buckets, np.fromiter(hashes.values(), np.int64, len(hashes)))
        filled = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(filled), pa.array(totals[filled])], names=["bucket", "uses"])

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, uses long")
    # As many rows as there are buckets, whatever the size of the input.
    rows = counted.groupBy("bucket").agg(F.sum("uses").alias("uses")).toPandas()
    found = np.zeros(buckets, np.int64)
    found[rows["bucket"].to_numpy(np.int64)] = rows["uses"].to_numpy(np.int64)
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket: a thousand times the log ratio of its smoothed shares in target and source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())])


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with at least ``least_words`` words.

    Returns one row per row of ``docs``: the id, ``n_features`` (repeats counted), ``weight``, ``score``
    and ``rank`` from 1 for drawn documents, else NULL; ties go to the smaller id. NULL and empty
    texts have no features and the weight 0. A NULL id is hashed as an empty one. Repeated rows are
    drawn each; other columns are ignored. With an empty target all features count alike rare there.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text_col), bucket_counts(target, buckets, longest, text_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                words, hashes = feature_hashes(text.as_py(), longest)
                weight = int(gains[np.array(hashes, np.int64) % buckets].sum()) // len(hashes) if hashes else 0
                chance = (int(sha256(f"{seed}:{name or ''}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
                rows.append((words, len(hashes), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch["id"], *map(pa.array, columns)], names=["id", "words", "n_features", "weight", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    scored = materialize(source.mapInArrow(weigh, f"id {id_type}, words long, n_features long, weight long, score long"), "importance-scores")
    return _ranked(scored, F.col("words") >= least_words, percent).withColumnRenamed("id", id_col)


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Give ranks in order of score without sorting all rows in one place: those of one score start where the higher ones end."""
    # Scores are whole numbers of at most five digits, so this table is small at any size of the input.
    levels = scored.where(eligible).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    levels["before"] = levels["count"].cumsum() - levels["count"]
    wanted = int(levels["count"].sum()) * percent // 100
    levels = levels[levels["before"] < wanted]
    columns = ["id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if levels.empty:
        return scored.select(*columns, none)
    high = eligible & (F.col("score") >= int(levels["score"].min()))
    starts = scored.sparkSession.createDataFrame(pd.DataFrame({"score": levels["score"], "before": levels["before"]}))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    drawn = scored.where(high).join(F.broadcast(starts), "score").withColumn("rank", place.cast("long"))
    return drawn.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).union(scored.where(~high).select(*columns, none))
