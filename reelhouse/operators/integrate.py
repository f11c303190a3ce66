"""Integrate the per-source tables into one star schema, and the load projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import date_parts
from reelhouse.model import TITLE_CUT


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def integrate_movies(*dimensions: DataFrame) -> DataFrame:
    """All movie rows without deduplication, minus rows with no id."""
    return _union(list(dimensions)).where(F.col("id").isNotNull())


def integrate_dates(*dimensions: DataFrame) -> DataFrame:
    """One row per non-NULL day over all date dimensions."""
    days = _union([d.select("date") for d in dimensions]).where(F.col("date").isNotNull()).distinct()
    return days.select("date", *date_parts("date"))


def integrate_ratings(*facts: DataFrame) -> DataFrame:
    """All ratings minus rows with no movie, day or client; NULL ratings and repeats stay."""
    return _union(list(facts)).where(
        F.col("movie_id").isNotNull() & F.col("rating_date").isNotNull() & F.col("client_id").isNotNull()
    )


def movies_load_projection(movies: DataFrame) -> DataFrame:
    """Typed movies rows as loaded: titles cut to their first 254 characters."""
    return movies.select(
        F.col("id").cast("string").alias("id"),
        F.substring(F.col("name").cast("string"), 1, TITLE_CUT).alias("name"),
        F.col("launch_year").cast("int").alias("launch_year"),
        F.col("hosted_at").cast("string").alias("hosted_at"),
    )


def dates_load_projection(dates: DataFrame) -> DataFrame:
    """Typed dates rows as loaded."""
    return dates.select(
        F.col("date").cast("date").alias("date"),
        F.col("day").cast("int").alias("day"),
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
    )


def ratings_load_projection(ratings: DataFrame) -> DataFrame:
    """Typed ratings rows as loaded."""
    return ratings.select(
        F.col("rating_date").cast("date").alias("rating_date"),
        F.col("client_id").cast("string").alias("client_id"),
        F.col("movie_id").cast("string").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
    )
