"""Exact duplicates by composable polynomial fingerprints.

A text's normalised bytes are cut into chunks. Each chunk is hashed on its own, as a
polynomial in fixed bases modulo fixed primes, and chunk hashes combine by shifting the left
one by the length of the right one: H(xy) = H(x) * base^|y| + H(y). So all chunks of a batch
are hashed in one matrix product, however their lengths differ.

Texts with equal fingerprints are then compared chunk by chunk: per group and chunk number
the smallest and the largest chunk must be the same bytes. These are aggregates that combine
before the shuffle, so a group of any size costs one chunk per task. Groups that turn out to
hold different texts are split by SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.membership import split_by_membership
from reelhouse.session import discard, materialize

#: Deleted before texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Primes just below 2^31 and a base for each.
MODULI = ((2147483647, 1103515245), (2147483629, 69069419), (2147483587, 1664525013), (2147483579, 22695477))
#: A chunk's sums stay below 2^8 * 2^31 * 2^12 = 2^51, which doubles hold exactly.
CHUNK = 4096
#: Chunks of this many bytes are compared.
COMPARED = 65536


def chunk_weights(moduli: tuple[tuple[int, int], ...]) -> np.ndarray:
    """Powers of each base for the places of a chunk, the last place having power 0."""
    return np.array([[pow(base, CHUNK - 1 - i, prime) for prime, base in moduli] for i in range(CHUNK)], dtype=np.float64)


def fingerprints(texts: list[bytes], moduli: tuple[tuple[int, int], ...] = MODULI, weights: np.ndarray | None = None) -> list[bytes]:
    """A fingerprint of each byte string; equal strings have equal ones."""
    weights = chunk_weights(moduli) if weights is None else weights
    primes, shift = [p for p, _ in moduli], [pow(b, CHUNK, p) for p, b in moduli]
    counts = [-(-len(t) // CHUNK) for t in texts]
    hashes = _chunk_hashes(texts, weights, primes)
    found = []
    for n in counts:
        state = [0] * len(primes)
        for _ in range(n):
            state = [(s * by + int(h)) % p for s, by, h, p in zip(state, shift, next(hashes), primes, strict=True)]
        found.append(b"".join(s.to_bytes(4, "big") for s in state))
    return found


def _chunk_hashes(texts: list[bytes], weights: np.ndarray, primes: list[int], at_once: int = 1024) -> Iterator[np.ndarray]:
    """Hashes of all chunks in order; zeros in front fill each text's first chunk up, which adds nothing to the sum."""

    def padded() -> Iterator[bytes]:
        for t in texts:
            first = len(t) % CHUNK
            if first:
                yield t[:first].rjust(CHUNK, b"\0")
            for at in range(first, len(t), CHUNK):
                yield t[at : at + CHUNK]

    held: list[bytes] = []
    for chunk in padded():
        held.append(chunk)
        if len(held) == at_once:
            yield from _hash_chunks(held, weights, primes)
            held = []
    if held:
        yield from _hash_chunks(held, weights, primes)


def _hash_chunks(chunks: list[bytes], weights: np.ndarray, primes: list[int]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(chunks), dtype=np.uint8).reshape(-1, CHUNK).astype(np.float64)
    return (matrix @ weights % primes).astype(np.int64)


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    moduli: tuple[tuple[int, int], ...] = MODULI,
) -> DataFrame:
    """For each row, which row of the same text stays.

    Texts are equal if they are the same after deleting white space; NULL counts as empty.
    Of equal texts, the row with the most code points in its original text stays, then the
    smallest id (NULL ids last); of rows that repeat an id as well, one stays. Returns one row
    per row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. Other columns are ignored.
    """
    weights = chunk_weights(moduli)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [normalised(t.as_py()) for t in batch["text"]]
            yield pa.record_batch(
                [
                    batch["id"],
                    batch["code_points"],
                    pa.array([(part << 40) + at + i for i in range(len(texts))], pa.int64()),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(fingerprints(texts, moduli, weights), pa.binary()),
                    pa.array([sha256(t).hexdigest() for t in texts], pa.string()),
                ],
                names=["id", "code_points", "row", "n_bytes", "print", "text_sha256"],
            )
            at += len(texts)

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    printed = materialize(
        source.withColumn("code_points", F.coalesce(F.length("text"), F.lit(0))).mapInArrow(
            prints, f"id {id_type}, code_points int, row long, n_bytes long, print binary, text_sha256 string"
        ),
        "text-prints",
    )
    groups = printed.groupBy("n_bytes", "print").agg(F.count("*").alias("rows")).where("rows > 1")
    # Stored, as the best copies below: only between plain shuffles can Spark split a group of many copies.
    groups = materialize(groups, "repeated-prints")
    repeated = printed.join(groups, ["n_bytes", "print"], "left_semi")
    mixed = materialize(_mixed_groups(source, repeated, moduli, weights), "mixed-prints")
    key = ["n_bytes", "print"]
    if not mixed.isEmpty():
        printed = printed.join(mixed.withColumn("mixed", F.lit(True)), key, "left")
        printed = printed.withColumn("split", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")).drop("mixed")
        key = [*key, "split"]
    else:
        discard(mixed)
    order = F.struct(-F.col("code_points"), F.col("id").isNull(), "id", "row")
    best = printed.groupBy(*key).agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    best = materialize(best, "best-copies")
    return printed.join(best, key).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def _mixed_groups(source: DataFrame, repeated: DataFrame, moduli, weights: np.ndarray) -> DataFrame:
    """``n_bytes`` and ``print`` of groups whose texts differ in some chunk."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["text"]:
                text = normalised(value.as_py())
                pieces = [text[i : i + COMPARED] for i in range(0, len(text), COMPARED)]
                name = fingerprints([text], moduli, weights)[0]
                yield pa.record_batch(
                    [
                        pa.array([len(text)] * len(pieces), pa.int64()),
                        pa.array([name] * len(pieces), pa.binary()),
                        pa.array(range(len(pieces)), pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["n_bytes", "print", "chunk", "bytes"],
                )

    # A few others may come along; they are equal to themselves.
    texts, _ = split_by_membership(source, "id", repeated.select("id"))
    pieces = texts.select("text").mapInArrow(chunks, "n_bytes long, print binary, chunk long, bytes binary")
    extremes = pieces.groupBy("n_bytes", "print", "chunk").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
    return extremes.where("low != high").select("n_bytes", "print").distinct()
