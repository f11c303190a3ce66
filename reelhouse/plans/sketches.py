"""Approximate aggregates with stated error bounds.

All sketches here are mergeable aggregation buffers (HyperLogLog++, a quantile
summary), so they combine map-side like a sum and never gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import platform_of

# Relative standard deviation of the distinct-count sketch; the allowed error is
# five such deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_clients(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per platform and month: exact rating count and estimated distinct clients."""
    labelled = ratings.withColumn("platform", platform_of("client_id")).where(F.col("platform").isNotNull())
    return labelled.groupBy("platform", F.trunc("rating_date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("ratings"),
        F.approx_count_distinct("client_id", rsd=rsd).alias("clients_estimate"),
    )


def approx_title_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie id: exact count of non-NULL ratings, estimated median and 90th percentile."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"), q.alias("q"))
        .select(
            "movie_id",
            "n_ratings",
            F.col("q")[0].alias("median_estimate"),
            F.col("q")[1].alias("p90_estimate"),
        )
    )


def heavy_hitter_titles(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movie ids holding at least ``share`` of all rating rows, with their counts.

    Counting per movie id is itself a combinable aggregation whose result has
    one row per movie, so the exact count is as cheap as a sketch here and the
    estimate has no error.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("est_ratings"))
    total = ratings.select(F.count("*")).scalar()
    return per_movie.where(F.col("est_ratings") >= total * F.lit(share))
