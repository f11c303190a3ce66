"""Schemas, platforms and declared constraints of the star schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class Platform(NamedTuple):
    """A streaming platform: its catalog label and the prefix of its client ids."""

    name: str
    client_prefix: str


# Catalog labels and client-id prefixes used throughout the warehouse.
NETFLIX = Platform("NETFLIX", "NET")
AMAZON = Platform("AMAZON", "AMA")
PLATFORMS = (AMAZON, NETFLIX)


class Star(NamedTuple):
    """The three warehouse tables."""

    movies: DataFrame
    dates: DataFrame
    ratings: DataFrame


MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("launch_year", T.IntegerType()),
        T.StructField("hosted_at", T.StringType()),
    ]
)

DATES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("rating_date", T.DateType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {"movies": MOVIES_SCHEMA, "dates": DATES_SCHEMA, "ratings": RATINGS_SCHEMA}

# Columns declared NOT NULL in the warehouse, per table.
REQUIRED_COLUMNS = {
    "dates": ("date", "day", "month", "year"),
    "movies": ("id", "name", "hosted_at"),
    "ratings": ("rating_date", "client_id", "movie_id"),
}

# Primary keys of the warehouse (ratings has none).
PRIMARY_KEYS = {"dates": "date", "movies": "id"}

# Declared character limits: (table, column, limit).
LENGTH_LIMITS = (
    ("movies", "id", 100),
    ("movies", "name", 255),
    ("movies", "hosted_at", 100),
    ("ratings", "client_id", 100),
    ("ratings", "movie_id", 100),
)

# Titles are cut to this many characters when movies are loaded.
TITLE_CUT = 254

# Extracted (pre-conform) shape of the review exports.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("review_date", T.StringType()),
    ]
)

REVIEW_COLUMNS = tuple(f.name for f in REVIEW_SCHEMA.fields)
