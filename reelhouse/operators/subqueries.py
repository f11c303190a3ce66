"""Subquery shapes expressed without cross joins or unbounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN the values of ``right_col``.

    SQL's three-valued NOT IN: one NULL on the right empties the result, and a
    NULL on the left survives only when the right is empty. A plain left anti
    join does neither, and Spark's own null-aware anti join broadcasts the right
    side whatever its size. Here the anti join is an ordinary (shuffled or
    adaptively broadcast) join, and two scalar subqueries over the right side
    supply the NULL rules.
    """
    values = right.select(F.col(right_col).alias("_v"))
    summary = values.agg(
        F.count("*").alias("rows"), F.count_if(F.col("_v").isNull()).alias("nulls")
    )
    right_rows = summary.select("rows").scalar()
    right_nulls = summary.select("nulls").scalar()
    kept = left.join(
        values.where(F.col("_v").isNotNull()).distinct(),
        left[left_col] == F.col("_v"),
        "left_anti",
    )
    return kept.where((right_rows == 0) | ((right_nulls == 0) & F.col(left_col).isNotNull()))
