"""Exact top-k inner products by a Voronoi join.

Vectors are grouped by their nearest pivot. Each group has a summary: its pivot, its radius,
and the distances of its k members closest to the pivot. For a query q and a member x at
distance d from pivot p, the product q.x lies within q.p - |q| d and q.p + |q| d. So the
summaries alone give each query a score that its k-th best match reaches at least, and a query
is sent only to groups that could beat it. Members and queries of a group are cut into blocks,
so a vector or query that occurs very often costs more tasks and not a longer one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

#: Pivots are drawn from this many rows at most, and there are at most so many.
PIVOT_SAMPLE = 20_000
MOST_PIVOTS = 512
#: Candidates of a block, and queries that meet them in one task. Both are dealt by hash, so these are means.
BLOCK = 4096
QUERY_BLOCK = 4096
#: Guards the bounds against rounding.
SLACK = 1e-6


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of floor(scale * component); vectors that are NULL or hold NULL or non-finite components are left out."""
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def chosen_pivots(vectors: DataFrame, rows: int, seed: int = 5) -> np.ndarray:
    """About sqrt(rows) pivots: distinct sampled vectors, each far from those chosen before."""
    share = min(1.0, 1.2 * PIVOT_SAMPLE / max(rows, 1))
    sample = vectors.sample(share, seed).limit(PIVOT_SAMPLE).toArrow()
    if not sample.num_rows:
        sample = vectors.limit(1).toArrow()
    points = np.unique(matrix(sample["vector"]), axis=0)
    random = np.random.default_rng(seed)
    wanted = min(len(points), MOST_PIVOTS, max(1, math.isqrt(rows) // 4))
    pivots = [points[random.integers(len(points))]]
    gap = ((points - pivots[0]) ** 2).sum(axis=1)
    while len(pivots) < wanted and gap.sum() > 0:
        pivots.append(points[random.choice(len(points), p=gap / gap.sum())])
        gap = np.minimum(gap, ((points - pivots[-1]) ** 2).sum(axis=1))
    return np.stack(pivots)


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k candidates with the highest inner product for each query, itself left out.

    Components are first turned into floor(scale * x), so scores are whole numbers and exact.
    All vectors must have the same length. Returns ``query_id``, ``rank`` from 1, the candidate's
    id and ``score``; ties go to the smaller id, and a query with fewer candidates gets them all.
    Vectors that are NULL, empty, or hold NULL or non-finite components take no part. Repeated
    rows of a candidate are candidates each. Other columns are ignored.
    """
    spark = candidates.sparkSession
    points = materialize(quantised(candidates, id_col, vector_col, scale), "knn-candidates")
    asked = quantised(queries, id_col, vector_col, scale)
    result = f"query_id long, rank int, `{id_col}` long, score long"
    rows = points.count()
    if not rows:
        return spark.createDataFrame([], result)
    pivots = chosen_pivots(points, rows)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"])
                squares = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)
                cell = squares.argmin(axis=1)
                distance = np.sqrt(np.maximum(squares[np.arange(len(x)), cell], 0))
                yield pa.record_batch([batch["id"], batch["vector"], pa.array(cell), pa.array(distance)], names=["id", "vector", "cell", "distance"])

    celled = materialize(points.mapInArrow(assign, "id long, vector array<double>, cell long, distance double"), "knn-cells")
    summary = _summaries(celled, k + 1)
    cells = summary["cell"].to_numpy()
    radius, sizes = summary["radius"].to_numpy(), summary["members"].to_numpy()
    blocks = np.maximum(1, -(-sizes // BLOCK))
    near = [np.array(d) for d in summary["nearest"]]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_cell, near_distance = np.repeat(np.arange(len(near)), [len(d) for d in near]), np.concatenate(near)
        for batch in batches:
            if not batch.num_rows:
                continue
            q = matrix(batch["vector"])
            length, products = np.linalg.norm(q, axis=1), q @ pivots[cells].T
            # One more than k, as the query itself may be among them.
            reached = products[:, near_cell] - length[:, None] * near_distance
            reached = np.partition(reached, -(k + 1), axis=1)[:, -(k + 1)] if reached.shape[1] > k else np.full(len(q), -np.inf)
            query, cell = np.nonzero(products + length[:, None] * radius + SLACK * (1 + np.abs(products)) >= reached[:, None])
            for start in range(0, len(query), 4096):
                part, there = query[start : start + 4096], cell[start : start + 4096]
                yield pa.record_batch(
                    [batch["id"].take(pa.array(part)), batch["vector"].take(pa.array(part)), pa.array(cells[there])], names=["id", "vector", "cell"]
                )

    routed = materialize(asked.mapInArrow(route, "id long, vector array<double>, cell long"), "knn-queries")
    # One row per pivot.
    asking = routed.groupBy("cell").count().toPandas().set_index("cell")["count"].reindex(cells, fill_value=0).to_numpy()
    cuts = F.broadcast(spark.createDataFrame(pd.DataFrame({"cell": cells, "blocks": blocks, "parts": -(-asking // QUERY_BLOCK)})))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.expr(f"pmod(xxhash64(id), {count})")
    routed = routed.join(cuts, "cell").select("id", "vector", "cell", every("blocks").alias("block"), own("parts").alias("part"))
    blocked = celled.join(cuts, "cell").where("parts > 0").select("id", "vector", "cell", own("blocks").alias("block"), every("parts").alias("part"))

    def solve(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            x, ids = matrix(right["vector"]), right["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            x, ids = x[order], ids[order]
            query_ids, q = left["id"].to_numpy(), matrix(left["vector"])
            for start in range(0, len(q), 512):
                scores = q[start : start + 512] @ x.T
                scores[query_ids[start : start + 512, None] == ids] = -np.inf
                for query_id, row in zip(query_ids[start : start + 512], scores, strict=True):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero(row >= least)
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    best = best[np.isfinite(row[best])]
                    found.append((np.full(len(best), query_id), ids[best], row[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    group = "cell", "block", "part"
    local = routed.groupBy(*group).cogroup(blocked.groupBy(*group)).applyInArrow(solve, "query_id long, id long, score long")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = local.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _summaries(celled: DataFrame, k: int) -> pd.DataFrame:
    """One row per pivot that has members: ``members``, ``radius`` and the k smallest ``nearest`` distances."""

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"cell": [], "distance": []})
        for batch in batches:
            held = pd.concat([held, batch]).sort_values("distance").groupby("cell").head(k)
        yield held

    sizes = celled.groupBy("cell").agg(F.count("*").alias("members"), F.max("distance").alias("radius")).toPandas()
    first = celled.select("cell", "distance").mapInPandas(closest, "cell long, distance double")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    first = first.withColumn("place", place).where(F.col("place") <= k).groupBy("cell").agg(F.collect_list("distance").alias("nearest"))
    return sizes.merge(first.toPandas(), on="cell").sort_values("cell")
