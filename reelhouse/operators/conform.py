"""Conform each source into its own movie dimension, date dimension and rating fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import calendar_day, date_parts, prefixed
from reelhouse.model import AMAZON, NETFLIX


def date_dimension(days: DataFrame, day_text: str) -> DataFrame:
    """One row per distinct parsed day of ``day_text`` with its calendar parts.

    Unparseable and missing values collapse into one row with a NULL date.
    The distinct runs as a partial aggregation, so only distinct days shuffle.
    """
    parsed = days.select(calendar_day(day_text).alias("date")).distinct()
    return parsed.select("date", *date_parts("date"))


def review_movie_dimension(reviews: DataFrame) -> DataFrame:
    """Movies of the review platform: one row per product_id (NULL ids form one row).

    The name is the smallest title by code points; NULL only when all are NULL.
    """
    return reviews.groupBy(F.col("product_id").alias("id")).agg(
        F.min("product_title").alias("name")
    ).select(
        "id",
        "name",
        F.lit(None).cast("int").alias("launch_year"),
        F.lit(AMAZON.name).alias("hosted_at"),
    )


def review_time_dimension(reviews: DataFrame) -> DataFrame:
    """Distinct review days of the review platform."""
    return date_dimension(reviews, "review_date")


def review_rating_fact(reviews: DataFrame) -> DataFrame:
    """One rating per review row; nothing is dropped here."""
    return reviews.select(
        calendar_day("review_date").alias("rating_date"),
        prefixed(AMAZON.client_prefix, "customer_id").alias("client_id"),
        F.col("product_id").alias("movie_id"),
        F.col("star_rating").cast("double").alias("rating"),
    )


def catalog_movie_dimension(titles: DataFrame) -> DataFrame:
    """Movies of the block platform: one row per catalog movie_id.

    Among an id's rows the smallest title (code points, untrimmed) wins, then
    the smallest year with NULL below every year; exact repeats change nothing.
    """
    chosen = titles.groupBy("movie_id").agg(F.min(F.struct("title", "year")).alias("pick"))
    return chosen.select(
        F.col("movie_id").alias("id"),
        F.col("pick.title").alias("name"),
        F.col("pick.year").cast("int").alias("launch_year"),
        F.lit(NETFLIX.name).alias("hosted_at"),
    )


def block_time_dimension(records: DataFrame) -> DataFrame:
    """Distinct rating days of the block records, orphans and malformed ones included."""
    return date_dimension(records, "rating_date")


def block_rating_fact(records: DataFrame) -> DataFrame:
    """One rating per block record; nothing is dropped here."""
    return records.select(
        calendar_day("rating_date").alias("rating_date"),
        prefixed(NETFLIX.client_prefix, "client_id").alias("client_id"),
        F.col("movie_id"),
        F.col("rating").cast("double").alias("rating"),
    )
