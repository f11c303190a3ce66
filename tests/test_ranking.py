"""Top-k with ties equals SQL rank() filtering, for any number of slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.ranking import top_k_with_ties


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_matches_rank(spark, buckets):
    rng = random.Random(buckets)
    # Few distinct counts, so ties at the cut are common.
    rows = [(g, f"t{i}", rng.randint(1, 6)) for g in ("x", "y") for i in range(60)]
    df = spark.createDataFrame(rows, "grp string, name string, n long")
    got = sorted(tuple(r) for r in top_k_with_ties(df, ["grp"], "n", 10, "r", tie_key="name", buckets=buckets).collect())
    ranked = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.col("n").desc())).cast("int"))
    want = sorted(tuple(r) for r in ranked.where("r <= 10").collect())
    assert got == want and len(got) >= 20
