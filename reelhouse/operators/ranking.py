"""Top-k per group with ties, without funnelling a large group through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
    tie_key: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    The rank is 1 plus the number of rows of the group with a strictly larger
    ``value_col`` (SQL ``rank()``), so ties share a rank and may give more than
    ``k`` rows. The group is first split into ``buckets`` slices by a hash of
    ``tie_key``; a row that is in the top ``k`` of its group is also in the top
    ``k`` of its slice, and every row that outranks it survives too, so ranking
    the survivors again gives the exact group rank. No task ever sorts more than
    a slice of a group.
    """
    if k < 1:
        raise ValueError("k must be positive")
    slice_key = F.pmod(F.hash(F.col(tie_key) if tie_key else F.col(value_col)), F.lit(buckets))
    desc = F.col(value_col).desc()
    in_slice = Window.partitionBy(*group_cols, "_slice").orderBy(desc)
    survivors = (
        df.withColumn("_slice", slice_key)
        .withColumn("_r", F.rank().over(in_slice))
        .where(F.col("_r") <= k)
        .drop("_slice", "_r")
    )
    in_group = Window.partitionBy(*group_cols).orderBy(desc)
    return survivors.withColumn(rank_col, F.rank().over(in_group).cast("int")).where(F.col(rank_col) <= k)
