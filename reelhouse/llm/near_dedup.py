"""Near-duplicate groups by an inverted join on MinHash signature coordinates.

A document's set of word shingles gets a signature of ``COORDINATES`` minima. Two sets of
similarity t agree in about t of the coordinates, so pairs must agree in ``match_threshold``
of them, four standard deviations below that mean (a linked pair is missed about once in
10,000 times).

1. Documents with the same set become one node.
2. Each node is posted under every (coordinate, value) pair. Values that only one node has
   are dropped. A node left with fewer than the threshold has no partner.
3. Prefix: of m remaining values a node keeps its m - threshold + 1 rarest. Two nodes that
   agree in enough coordinates must meet in one of these.
4. Skip: posting lists with the same members are merged into one.
   A long list is cut into blocks, each two of which meet in a task of bounded size.
5. Collisions are counted: a member stays in a list only for a partner that agrees with it in
   enough coordinates, and that it meets in no list before this one.
6. Only these members are compared on their full shingle sets. A task returns a spanning
   forest of its links and never the pairs themselves.
7. Connected components of the links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.operators.components import component_members
from reelhouse.llm.membership import split_by_membership
from reelhouse.session import discard, materialize

COORDINATES = 64
#: Members and shingles of a block of a long posting list.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1_000_000
MULTIPLIERS = np.random.default_rng(20210).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def match_threshold(similarity: float) -> int:
    """Coordinates in which a pair of this similarity agrees, but for one pair in 10,000."""
    mean = COORDINATES * similarity
    return max(1, math.floor(mean - 4 * math.sqrt(mean * (1 - similarity))))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; of the whole text if it has fewer words; empty without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - size + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + count]) * STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash function, as signed 32-bit integers."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at : at + 4096, None] * MULTIPLIERS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its group; sets are linked if 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, (start, start + width))
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[row[low:high], column[low:high] - start] = 1
        shared += present @ present.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first.tolist()
        first = lower


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each row its group of near-duplicates.

    Words are runs without ASCII white space, A-Z lower-cased. Rows are linked if their shingle
    sets have ``100 * intersection >= percent * union``, and groups are the connected components.
    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (true for one row of each group, that with this id). A NULL text
    and one without words have no shingles and are linked with nothing. NULL ids sort last.
    Other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch(
                [
                    batch["id"],
                    pa.array([(part << 40) + at + i for i in range(len(sets))], pa.int64()),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([_set_print(s) for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ],
                names=["id", "row", "n_shingles", "print", "signature"],
            )
            at += len(sets)

    described = materialize(
        source.mapInArrow(describe, f"id {id_type}, row long, n_shingles long, print binary, signature array<int>"), "signatures"
    )
    nodes = materialize(
        described.where("n_shingles > 0")
        .groupBy("print")
        .agg(F.min(F.struct("row", "id", "n_shingles", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("print", F.col("first.row").alias("node"), "first.id", "first.n_shingles", "first.signature"),
        "shingle-nodes",
    )
    threshold = match_threshold(percent / 100)
    lists = materialize(_posting_lists(nodes, threshold), "posting-lists")
    matches = materialize(_matching_members(nodes, lists, threshold), "matching-members")
    discard(lists)
    links = materialize(_confirmed_links(source, nodes, matches, shingle_words, percent), "near-links")
    discard(matches)
    members = materialize(component_members(links), "near-members")
    grouped = nodes.select("print", "node").join(members, "node", "left")
    placed = described.drop("signature").join(grouped.select("print", F.coalesce("component", "node").alias("component")), "print", "left")
    placed = placed.withColumn("component", F.coalesce("component", "row"))
    smallest = placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("smallest"))
    return placed.join(smallest, "component").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("smallest.id").alias("component_id"),
        (F.col("row") == F.col("smallest.row")).alias("kept"),
    )


def _set_print(shingles: np.ndarray) -> bytes:
    data = shingles.tobytes()
    return b"".join(xxh3_64_intdigest(data, seed=s).to_bytes(8, "big") for s in (1, 2))


def _posting_lists(nodes: DataFrame, threshold: int) -> DataFrame:
    """``key`` (coordinate and value), ``node``, and the list's ``blocks``: where two nodes that may be linked meet."""
    posted = nodes.select("node", F.posexplode("signature").alias("place", "value"))
    posted = posted.select("node", F.expr("shiftleft(cast(place as long), 32) | (cast(value as long) & 4294967295L)").alias("key"))
    lengths = posted.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    shared = posted.join(lengths, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("values"))
    prefix = shared.where(F.size("values") >= threshold).select(
        "node", F.explode(F.slice("values", F.lit(1), F.size("values") - (threshold - 1))).alias("value")
    )
    prefix = materialize(prefix.select("node", "value.key"), "posting-prefixes")
    sized = prefix.join(nodes.select("node", "n_shingles"), "node")
    lists = sized.groupBy("key").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.expr("bit_xor(xxhash64(node))").alias("who")
    )
    merged = lists.where("members > 1").groupBy("members", "shingles", "who").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    return prefix.join(merged.select("key", blocks.alias("blocks")), "key")


def agreeing(signatures: np.ndarray, threshold: int) -> np.ndarray:
    """Which two signatures have the same values in ``threshold`` coordinates."""
    counts = np.zeros((len(signatures), len(signatures)), np.uint8)
    for column in signatures.T:
        counts += column[:, None] == column
    np.fill_diagonal(counts, 0)
    return counts >= threshold


def met_before(lists: list[np.ndarray], key: int) -> np.ndarray:
    """Which two members stand together in a list with a smaller key as well."""
    row = np.repeat(np.arange(len(lists)), [len(own) for own in lists])
    keys = np.concatenate(lists)
    row, keys = row[keys < key], keys[keys < key]
    _, column, uses = np.unique(keys, return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    present = np.zeros((len(lists), int(shared.sum())), np.float32)
    present[row[shared[column]], place[column[shared[column]]]] = 1
    return present @ present.T > 0


def _matching_members(nodes: DataFrame, lists: DataFrame, threshold: int) -> DataFrame:
    """``key``, ``pair`` and ``node``: members of each list, in pairs of its blocks, with a matching partner that they meet there first."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, pair), members, signatures, keys in _runs_of_key(batches, "signature", "keys"):
            pairs = agreeing(np.stack(signatures), threshold)
            if pairs.any():
                found = np.array(members)[(pairs & ~met_before(keys, key)).any(axis=1)]
                yield pa.record_batch([*(pa.array(np.full(len(found), v)) for v in (key, pair)), pa.array(found)], names=["key", "pair", "node"])

    own = F.expr("pmod(xxhash64(node), blocks)")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
            lambda other: F.least(other, own) * F.col("blocks") + F.greatest(other, own),
        )
    )
    # A node stands in at most as many lists as it has coordinates.
    described = lists.groupBy("node").agg(F.collect_list("key").alias("keys")).join(nodes.select("node", "signature"), "node")
    together = lists.select("key", "node", F.explode(pairs).alias("pair")).join(described, "node")
    together = together.repartition("key", "pair").sortWithinPartitions("key", "pair", "node")
    return together.select("key", "pair", "node", "signature", "keys").mapInArrow(match, "key long, pair long, node long")


def _confirmed_links(source: DataFrame, nodes: DataFrame, matches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node`` and ``first``: links that hold together each compared list, confirmed on full shingle sets."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch(
                [pa.array(map(_set_print, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["print", "shingles"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members, sets in _runs_of_key(batches, "shingles"):
            first = linked_groups(sets, percent)
            found = [(members[i], members[f]) for i, f in enumerate(first) if i != f]
            if found:
                a, b = zip(*found, strict=True)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["node", "first"])

    wanted = matches.select("node").distinct().join(nodes.select("node", "id", "print"), "node")
    texts, _ = split_by_membership(source, "id", wanted.select("id"))
    sets = texts.select("text").mapInArrow(sets_of, "print binary, shingles binary").join(wanted.select("node", "print"), "print")
    sets = materialize(sets.dropDuplicates(["node"]).select("node", "shingles"), "shingle-sets")
    together = matches.join(sets, "node").repartition("key", "pair").sortWithinPartitions("key", "pair", "node")
    return together.select("key", "pair", "node", "shingles").mapInArrow(compare, "node long, first long")


def _runs_of_key(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """(key, pair), its nodes, and for each column their arrays of numbers; only one such run is held at a time."""
    held, members = None, []
    for batch in batches:
        arrays = zip(*(_arrays(batch[c]) for c in columns), strict=True)
        for key, pair, node, own in zip(*(batch[c].to_pylist() for c in ("key", "pair", "node")), arrays, strict=True):
            if (key, pair) != held:
                if len(members) > 1:
                    yield held, *map(list, zip(*members, strict=True))
                held, members = (key, pair), []
            members.append((node, *own))
    if len(members) > 1:
        yield held, *map(list, zip(*members, strict=True))


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column, or those of a binary one as unsigned 64-bit integers."""
    if pa.types.is_binary(column.type):
        return [np.frombuffer(data, dtype=np.uint64) for data in column.to_pylist()]
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []
