"""Pack tokenised documents into sequences of fixed length by concatenating and cutting.

All documents form one long stream of tokens, each followed by an end token, and the
stream is cut every ``length`` tokens. Only the last sequence can be short.

The first pass encodes each partition once and stores, with every document, how many tokens
precede it in its partition. The second pass sums the partitions' totals, which gives each
partition its place in the stream, and cuts each document where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.bpe import LibraryCodec, codec, shared_definition
from reelhouse.session import materialize


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """First pass: ``id``, ``ids`` (four bytes each, end token last), ``part`` and ``before`` (tokens before it in the part)."""
    shared = shared_definition(docs, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = codec(shared.value, LibraryCodec), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for ids in table.encode(batch["text"], end):
                stops = before + pc.binary_length(ids).to_numpy().cumsum(dtype=np.int64) // 4
                starts, before = np.concatenate([[before], stops[:-1]]), int(stops[-1])
                yield pa.record_batch(
                    [batch["id"].slice(at, len(ids)), ids, pa.array(np.full(len(ids), part)), pa.array(starts)], names=["id", "ids", "part", "before"]
                )
                at += len(ids)

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {id_type}, ids binary, part long, before long")


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns the id, ``start`` and ``length`` of the piece inside its document, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens`` with the end token,
    ``sequence_id``, ``offset`` inside the sequence, and the ids themselves in ``piece_ids``.
    A NULL or empty text is the end token alone. Repeated rows are packed each; no rows give no
    sequences; other columns are ignored.
    """
    stored = materialize(encoded_documents(docs, tokenizer_path, end_id, id_col, text_col), "packing-ids", "zstd")
    totals = stored.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("tokens"))
    # One row per input partition, so the running sum and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    placed = stored.join(F.broadcast(places), "part").select(
        "id",
        "ids",
        (F.col("part_start") + F.col("before")).alias("first"),
        F.expr("octet_length(ids) div 4").cast("long").alias("doc_tokens"),
    )
    pieces = F.expr(
        f"""transform(sequence(first div {length}, (first + doc_tokens - 1) div {length}), s -> named_struct(
            'start', greatest(s * {length} - first, 0L),
            'length', least((s + 1) * {length} - first, doc_tokens) - greatest(s * {length} - first, 0L),
            'sequence_id', s,
            'offset', greatest(first - s * {length}, 0L)))"""
    )
    cut = placed.select("id", "ids", "doc_tokens", F.explode(pieces).alias("piece"))
    ids = F.expr("substring(ids, cast(4 * piece.start + 1 as int), cast(4 * piece.length as int))")
    return cut.select(
        F.col("id").alias(id_col),
        "piece.start",
        "piece.length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "piece.sequence_id",
        "piece.offset",
        ids.alias("piece_ids"),
    )
