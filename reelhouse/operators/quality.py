"""Declared warehouse constraints, checked as Spark jobs.

Parquet tables accept NULL in NOT NULL columns and have no primary or foreign
keys, so each declared constraint becomes an aggregation. Every check is one
pass with map-side combining: NULL and length counts are conditional counts,
key checks group by the key, and foreign-key checks aggregate ratings per key
before an anti join against the (much smaller) dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import calendar_day, empty_to_null
from reelhouse.model import LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS, Star
from reelhouse.session import materialize


BLOCKING = ("not_null", "length")


def _as_text(column: str) -> F.Column:
    return F.col(column).cast("string")


def required_column_violations(star: Star) -> DataFrame:
    """NULL count of every NOT NULL column: table_name, column_name, violations."""
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = getattr(star, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])
            ).alias("v")
        ).select(F.lit(table).alias("table_name"), "v.column_name", "v.violations")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_violations(star: Star) -> DataFrame:
    """Primary-key values occurring more than once: table_name, key_value, occurrences."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = getattr(star, table)
        value = F.date_format(key, "yyyy-MM-dd") if table == "dates" else _as_text(key)
        parts.append(
            df.groupBy(value.alias("key_value"))
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_rating_violations(star: Star) -> DataFrame:
    """Rating foreign-key values with no dimension row: foreign_key, key_value, ratings."""
    by_movie = star.ratings.groupBy("movie_id").agg(F.count("*").alias("ratings"))
    movie_ids = star.movies.select(F.col("id").alias("movie_id")).distinct()
    movies = by_movie.join(movie_ids, "movie_id", "left_anti").select(
        F.lit("movie_id").alias("foreign_key"), F.col("movie_id").alias("key_value"), "ratings"
    )
    by_day = star.ratings.groupBy("rating_date").agg(F.count("*").alias("ratings"))
    days = star.dates.select(F.col("date").alias("rating_date")).distinct()
    dates = by_day.join(days, "rating_date", "left_anti").select(
        F.lit("rating_date").alias("foreign_key"),
        F.date_format("rating_date", "yyyy-MM-dd").alias("key_value"),
        "ratings",
    )
    return movies.unionByName(dates)


def string_length_violations(loaded: Star) -> DataFrame:
    """Values longer than their declared limits, in the rows about to be loaded."""
    parts = []
    for table in ("movies", "ratings"):
        limits = [(c, n) for t, c, n in LENGTH_LIMITS if t == table]
        df = getattr(loaded, table)
        counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c).alias("column_name"),
                                F.lit(n).cast("int").alias("limit_chars"),
                                F.col(c).alias("violations"),
                            )
                            for c, n in limits
                        ]
                    )
                ).alias("v")
            ).select(F.lit(table).alias("table_name"), "v.column_name", "v.limit_chars", "v.violations")
        )
    return reduce(DataFrame.unionByName, parts)


def _violations_per_key(table: str, rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: its rows ``n``, those with a NULL that is not allowed, and those with too long a value."""
    null = [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]]
    long = [F.coalesce(F.length(c) > n, F.lit(False)) for t, c, n in LENGTH_LIMITS if t == table]
    either = lambda conditions: F.count_if(reduce(lambda a, b: a | b, conditions, F.lit(False)))
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), either(null).alias("nulls"), either(long).alias("too_long"))


def _rules(table: str, summary: DataFrame, **violations: F.Column) -> DataFrame:
    """One report row per rule, all from one aggregation of a summary."""
    counts = summary.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(rule) for rule, count in violations.items()])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"), F.lit(r in BLOCKING).alias("blocking")) for r in violations])
    return counts.select(F.lit(table).alias("table_name"), F.inline(rows))


def star_constraint_report(loaded: Star) -> DataFrame:
    """One row per (table_name, rule): violation counts and whether they block the load.

    not_null and length block; primary_key and the two foreign keys are reported only. Each table
    is read once, for a summary by its keys that answers all its rules. Those of movies and dates
    also hold the keys that ratings may refer to, so they are written under the checkpoint root.
    """
    movies = materialize(_violations_per_key("movies", loaded.movies, "id"), "report-movies")
    dates = materialize(_violations_per_key("dates", loaded.dates, "date"), "report-dates")
    ratings = (
        _violations_per_key("ratings", loaded.ratings, "movie_id", "rating_date")
        .join(movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("has_movie")), "movie_id", "left")
        .join(dates.select(F.col("date").alias("rating_date"), F.lit(True).alias("has_date")), "rating_date", "left")
    )
    nulls, too_long, repeated = F.sum("nulls"), F.sum("too_long"), F.count_if(F.col("n") > 1)
    without = lambda key: F.sum(F.when(F.col(key).isNull(), F.col("n")))
    parts = [
        _rules("dates", dates, not_null=nulls, primary_key=repeated),
        _rules("movies", movies, not_null=nulls, primary_key=repeated, length=too_long),
        _rules("ratings", ratings, not_null=nulls, length=too_long, foreign_key_movies=without("has_movie"), foreign_key_dates=without("has_date")),
    ]
    return reduce(DataFrame.unionByName, parts)


def malformed_block_records(records: DataFrame) -> DataFrame:
    """Record lines the warehouse drops or cannot rate, with the first reason.

    Reasons in order: blank, no_movie, no_client, bad_date, bad_rating,
    out_of_range. Records with the last two still reach the warehouse.
    Input: parsed block records (file_name, line_no, text, movie_id,
    client_id, rating, rating_date).
    """
    reason = (
        F.when(F.trim("text") == "", "blank")
        .when(F.col("movie_id").isNull(), "no_movie")
        .when(F.col("client_id").isNull(), "no_client")
        .when(calendar_day("rating_date").isNull(), "bad_date")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(~F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0), "out_of_range")
    )
    return (
        records.select("file_name", "line_no", F.col("text").alias("line"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rating_value_repairs(records: DataFrame) -> DataFrame:
    """Per block file, rating texts that are not whole stars and what the warehouse keeps of each.

    ``rating_text`` is the trimmed field, empty where it is missing; ``stored_rating`` the number
    kept for it, NULL for text that is none. ``records`` counts the lines with that text,
    ``loaded_records`` those that the warehouse loads all the same, and ``file_records`` all of the
    file's record lines that are not blank. Input as for ``malformed_block_records``.
    """
    loads = (
        F.col("movie_id").isNotNull() & F.col("client_id").isNotNull() & calendar_day("rating_date").isNotNull()
    )
    texts = (
        records.where(F.trim("text") != "")
        .groupBy("file_name", F.coalesce(F.trim(F.get(F.split("text", ","), 1)), F.lit("")).alias("rating_text"))
        .agg(
            F.count("*").alias("records"),
            F.first("rating").alias("stored_rating"),
            F.count_if(loads).alias("loaded_records"),
        )
    )
    # One small row per file and distinct text.
    in_file = Window.partitionBy("file_name")
    whole = F.coalesce(F.col("stored_rating").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))
    return (
        texts.withColumn("file_records", F.sum("records").over(in_file))
        .where(~whole)
        .select("file_name", "rating_text", "records", "stored_rating", "loaded_records", "file_records")
    )


def review_row_quarantine(video_reviews: DataFrame) -> DataFrame:
    """Reviews the warehouse drops or cannot rate, once per review_id, with the first reason.

    Reasons in order: no_product, no_customer, bad_date, no_rating. Problem rows
    are filtered before the deduplication, so only they are shuffled.
    """
    reason = (
        F.when(empty_to_null("product_id").isNull(), "no_product")
        .when(F.col("customer_id").isNull(), "no_customer")
        .when(calendar_day(empty_to_null("review_date")).isNull(), "bad_date")
        .when(F.col("star_rating").isNull(), "no_rating")
    )
    return (
        video_reviews.select("review_id", "file_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["review_id"])
    )
