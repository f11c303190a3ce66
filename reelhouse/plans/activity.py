"""Activity and time-series analyses over the loaded ratings.

Windows here always run over data already aggregated to a bounded grain (per
movie and day, per platform and day), never over raw rating rows, so no window
partition grows with the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import platform_of
from reelhouse.model import NETFLIX
from reelhouse.operators.ranking import top_k_with_ties
from reelhouse.operators.spread import dealt_by_client


def _with_platform(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("platform", platform_of("client_id")).where(F.col("platform").isNotNull())


def _month(day: str) -> Column:
    return F.trunc(day, "month").cast("date")


def client_activity_span(ratings: DataFrame) -> DataFrame:
    """Per client: first and last rating day, ratings, distinct movies, mean rating."""
    return dealt_by_client(ratings).groupBy("client_id").agg(
        F.min("rating_date").alias("first_day"),
        F.max("rating_date").alias("last_day"),
        F.count("*").alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )


def client_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Clients grouped by the month of their first rating, active per later month.

    Both sides of the join are one row per client (or per client and month), so
    a heavy client is one row like any other.
    """
    active = ratings.select("client_id", _month("rating_date").alias("month")).distinct()
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    retained = (
        active.join(cohorts, "client_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_clients"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_clients", "cohort_size"
    )


def platform_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Per platform and month with ratings: ratings, clients, movies, mean rating."""
    return _with_platform(ratings).groupBy("platform", _month("rating_date").alias("month")).agg(
        F.count("*").alias("ratings"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )


def monthly_figure_revisions(rows: DataFrame, file_arrivals: DataFrame) -> DataFrame:
    """How late files changed each month's rating count and mean.

    rows: ratings with the ``source_file`` each came from; a file counts from its first arrival, by
    the UTC month. Per platform, rating month and month of landing: the ratings that were new, all
    known by then with their mean, and their share of what is known today.
    """
    # One row per file and month, so neither the join nor the window sees single ratings.
    per_file = _with_platform(rows).groupBy("platform", _month("rating_date").alias("rating_month"), F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )
    landed = file_arrivals.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    utc = F.to_utc_timestamp("landed_at", F.current_timezone())
    landings = per_file.join(landed.select("file_name", F.trunc(utc, "month").alias("landed_month")), "file_name").groupBy(
        "platform", "rating_month", "landed_month"
    )
    monthly = landings.agg(F.sum("n").alias("new_ratings"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
    month = Window.partitionBy("platform", "rating_month")
    so_far = month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("new_ratings").over(so_far)
    return monthly.select(
        "platform",
        "rating_month",
        "landed_month",
        "new_ratings",
        known.alias("known_ratings"),
        F.try_divide(F.sum("rating_sum").over(so_far), F.sum("rated").over(so_far)).alias("known_mean"),
        (known / F.sum("new_ratings").over(month)).alias("known_share"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per platform and rating value (NULL and odd values included): rows and share."""
    counts = _with_platform(ratings).groupBy("platform", "rating").agg(F.count("*").alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("platform"))
    return counts.withColumn("share", F.col("ratings") / total)


def _daily_counts(ratings: DataFrame) -> DataFrame:
    return _with_platform(ratings).groupBy("platform", F.col("rating_date").alias("day")).agg(
        F.count("*").alias("ratings")
    )


def _calendar(daily: DataFrame) -> DataFrame:
    """Every day from each platform's first to its last rating day."""
    spans = daily.groupBy("platform").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return spans.select(
        "platform", "first", "last", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def rolling_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Daily ratings per platform over a dense calendar with a trailing seven-day mean."""
    daily = _daily_counts(ratings)
    dense = _calendar(daily).join(daily, ["platform", "day"], "left").select(
        "platform", "day", F.coalesce("ratings", F.lit(0)).alias("ratings")
    )
    trailing = Window.partitionBy("platform").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return dense.withColumn("avg_7d", F.avg("ratings").over(trailing))


def calendar_gap_days(ratings: DataFrame) -> DataFrame:
    """Days strictly inside each platform's rating span without any rating."""
    daily = _daily_counts(ratings)
    inside = _calendar(daily).where((F.col("day") > F.col("first")) & (F.col("day") < F.col("last")))
    return inside.join(daily, ["platform", "day"], "left_anti").select("platform", "day")


def title_running_totals(ratings: DataFrame) -> DataFrame:
    """Per movie and rating day: ratings that day and the running total up to it."""
    per_day = ratings.groupBy("movie_id", "rating_date").agg(F.count("*").alias("day_ratings"))
    upto = Window.partitionBy("movie_id").orderBy("rating_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("running_ratings", F.sum("day_ratings").over(upto))


def title_rank_by_year(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Each year's most rated titles per platform, ties sharing a rank, ranks up to ``k``."""
    per_movie_year = ratings.groupBy("movie_id", F.year("rating_date").cast("int").alias("year")).agg(
        F.count("*").alias("n")
    )
    per_name = (
        per_movie_year.join(
            movies.select(F.col("id").alias("movie_id"), "name", F.col("hosted_at").alias("platform")),
            "movie_id",
        )
        .groupBy("platform", "year", "name")
        .agg(F.sum("n").alias("ratings"))
    )
    return top_k_with_ties(per_name, ["platform", "year"], "ratings", k, "title_rank", tie_key="name")


def _netflix_years(movies: DataFrame) -> DataFrame:
    return movies.where((F.col("hosted_at") == NETFLIX.name) & F.col("launch_year").isNotNull()).select(
        F.col("id").alias("movie_id"), "launch_year"
    )


def rating_age_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of block-catalog titles by the title's age in years at rating time."""
    per_movie_year = ratings.groupBy("movie_id", F.year("rating_date").alias("year")).agg(
        F.count("*").alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )
    joined = per_movie_year.join(_netflix_years(movies), "movie_id")
    return joined.groupBy((F.col("year") - F.col("launch_year")).cast("int").alias("age_years")).agg(
        F.sum("rows").alias("ratings"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )


def launch_year_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per launch year of the block catalog: titles, rated titles, ratings, mean rating."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )
    joined = _netflix_years(movies).join(per_movie, "movie_id", "left")
    return joined.groupBy("launch_year").agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("rows") > 0).alias("rated_titles"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("ratings"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )


def weighted_title_rating(ratings: DataFrame, movies: DataFrame, m: float = 100.0) -> DataFrame:
    """Per title: votes, mean rating and a mean pulled towards the overall mean by ``m`` votes."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )
    per_name = (
        per_movie.join(movies.select(F.col("id").alias("movie_id"), "name"), "movie_id")
        .groupBy("name")
        .agg(F.sum("rated").alias("votes"), F.sum("rating_sum").alias("rating_sum"))
    )
    overall = per_name.select(F.try_divide(F.sum("rating_sum"), F.sum("votes"))).scalar()
    rated = per_name.where(F.col("votes") > 0)
    mean = F.col("rating_sum") / F.col("votes")
    return rated.select(
        "name",
        F.col("votes").cast("long").alias("votes"),
        mean.alias("mean_rating"),
        ((F.col("votes") * mean + F.lit(float(m)) * overall) / (F.col("votes") + F.lit(float(m)))).alias(
            "weighted_rating"
        ),
    )
