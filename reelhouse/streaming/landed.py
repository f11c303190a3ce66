"""Rating rows of a given set of landed raw files.

Files are independent (a record's movie comes from a header in the same file),
so any subset of files can be parsed on its own and gives the same rows as a
parse of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import calendar_day, prefixed
from reelhouse.model import AMAZON, NETFLIX
from reelhouse.operators.block_records import DEFAULT_LINES_PER_BUCKET, parse_block_lines
from reelhouse.sources.block_text import read_block_files
from reelhouse.sources.review_tsv import read_review_lines, review_columns

ROW_SCHEMA = "source_file string, feed string, rating_date date, client_id string, movie_id string, rating double"


def _paths(folder: str, names: list[str]) -> list[str]:
    return [f"{folder.rstrip('/')}/{n}" for n in names]


def block_file_rows(spark: SparkSession, folder: str, names: list[str], lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET) -> DataFrame:
    return block_record_rows(parse_block_lines(read_block_files(spark, _paths(folder, names), name_glob=None), lines_per_bucket))


def block_record_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("file_name").alias("source_file"),
        F.lit("ratings").alias("feed"),
        calendar_day("rating_date").alias("rating_date"),
        prefixed(NETFLIX.client_prefix, "client_id").alias("client_id"),
        "movie_id",
        "rating",
    )


def review_file_reviews(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    lines = read_review_lines(spark, _paths(folder, names), name_glob=None)
    return review_columns(lines, keep=("file_name",)).withColumnRenamed("file_name", "source_file")


def review_file_rows(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "source_file",
        F.lit("reviews").alias("feed"),
        calendar_day("review_date").alias("rating_date"),
        prefixed(AMAZON.client_prefix, "customer_id").alias("client_id"),
        F.col("product_id").alias("movie_id"),
        F.col("star_rating").cast("double").alias("rating"),
    )


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rating rows that the warehouse keeps: those with a movie, a day and a client."""
    return rows.where(F.col("movie_id").isNotNull() & F.col("rating_date").isNotNull() & F.col("client_id").isNotNull())
