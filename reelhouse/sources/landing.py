"""Landing tables: the raw feeds as delivered to the warehouse, one Parquet table each.

``block_lines`` holds the rating text files line by line, ``title_catalog`` the
title CSV rows, ``video_reviews`` the review export rows and ``file_arrivals``
the landing log. The functions below bring the catalog and review tables into
the same shapes as the raw file readers produce, so every later stage is shared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import empty_to_null
from reelhouse.model import REVIEW_COLUMNS

# Column layouts of the landing tables; reading with them skips schema inference.
LANDING_SCHEMAS = {
    "block_lines": "file_name string, line_no bigint, line string",
    "title_catalog": "movie_id bigint, year int, title string",
    "video_reviews": (
        "review_id string, marketplace string, customer_id bigint, product_id string, "
        "product_parent bigint, product_title string, product_category string, star_rating int, "
        "helpful_votes int, total_votes int, vine string, verified_purchase string, "
        "review_headline string, review_body string, review_date string, file_name string"
    ),
    "file_arrivals": "file_name string, feed string, landed_at timestamp",
}
LANDING_TABLES = tuple(LANDING_SCHEMAS)


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One landing table from ``folder`` (``<folder>/<table>.parquet``)."""
    if table not in LANDING_SCHEMAS:
        raise ValueError(f"unknown landing table {table!r}")
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(os.path.join(folder, f"{table}.parquet"))


def catalog_rows(title_catalog: DataFrame) -> DataFrame:
    """Catalog rows as the title CSV reader gives them: movie_id as decimal text."""
    return title_catalog.select(
        F.col("movie_id").cast("string").alias("movie_id"),
        F.col("year").cast("int").alias("year"),
        F.col("title"),
    )


def review_rows(video_reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five review columns as the TSV reader gives them, after the columns in ``keep``.

    customer_id becomes decimal text and empty text fields become NULL, exactly
    as an empty tab-separated field reads back.
    """
    cols = [F.col(name) for name in keep]
    for name in REVIEW_COLUMNS:
        if name == "star_rating":
            cols.append(F.col(name).cast("int").alias(name))
        else:
            cols.append(empty_to_null(F.col(name).cast("string")).alias(name))
    return video_reviews.select(*cols)
