"""The sixteen market questions, answered in one report from a loaded warehouse.

Ratings are read three times: for a summary by day and movie, for one by client, and for the
movies of the few most active clients. All answers come from these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import platform_of
from reelhouse.model import AMAZON, NETFLIX, PLATFORMS
from reelhouse.plans import analytics
from reelhouse.session import materialize

#: Ratings that count as good.
GOOD = (4, 5)


def _number(question: str, answer: DataFrame) -> DataFrame:
    """An answer of one row and one number."""
    return _rows(question, answer, None, F.col(answer.columns[0]), F.lit(1))


def _rows(question: str, answer: DataFrame, label: str | None, value: Column | None, place: Column) -> DataFrame:
    return answer.select(
        F.lit(question).alias("question"),
        place.cast("int").alias("place"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        (F.lit(None) if value is None else value).cast("double").alias("value"),
    )


def _place(best: str, name: str) -> Column:
    """Position in a ranking that was cut to a few rows before."""
    return F.row_number().over(Window.orderBy(F.col(best).desc_nulls_last(), F.col(name).asc_nulls_last()))


def market_answers(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """question, place, label and value: one row per row of each question's answer.

    ``place`` is the position in the ranking, 1 for answers of one row and NULL for lists without
    an order; ``label`` and ``value`` are the answer's text and number, NULL where it has none.
    """
    days = day_movie_stars(ratings)
    per_movie = days.groupBy("movie_id").agg(*[F.sum(c).alias(c) for c in ("rows", "rated", "rating_sum")])
    stars = F.explode(F.array_compact(F.array(*[F.when(F.col(f"stars_{n}"), float(n)) for n in GOOD]))).alias("rating")
    well = days.select("movie_id", stars).distinct()
    per_client = materialize(analytics.ratings_per_client(ratings), "ratings-per-client")
    answers = [
        _number("amazon_catalog_size", analytics.catalog_size(movies, AMAZON)),
        _number("netflix_catalog_size", analytics.catalog_size(movies, NETFLIX)),
        _number("catalog_overlap_pct", analytics.catalog_overlap_pct(movies)),
        _number("platform_rating_gap", analytics.rating_gap(per_movie, movies)),
        _number("peak_launch_year", analytics.peak_launch_year(movies)),
    ]
    for question, absent_from in (("netflix_only_well_rated", AMAZON), ("amazon_only_well_rated", NETFLIX)):
        listed = analytics.well_rated_titles(well, movies, absent_from)
        answers.append(_rows(question, listed, "movie_name", F.col("rating"), F.lit(None)))
    titles = analytics.busiest_titles(per_movie, movies)
    answers.append(
        _rows("most_rated_titles", titles, "name", F.col("movie_evaluations"), _place("movie_evaluations", "name"))
    )
    # A few rows per platform.
    raters = {p: materialize(analytics.busiest_clients(per_client, p), "top-raters") for p in PLATFORMS}
    top = F.broadcast(reduce(DataFrame.union, raters.values()).select("client_id"))
    rated = materialize(ratings.join(top, "client_id", "left_semi").select(platform_of("client_id").alias("platform"), "movie_id").distinct(), "top-rated")
    for platform in PLATFORMS:
        name = platform.name.lower()
        per_day = days.groupBy("rating_date").agg(F.sum("rows").alias("rows"), F.sum(f"{platform.client_prefix}_rows").alias("own"))
        volume = per_day.where("own > 0").agg(F.coalesce(F.max_by("rows", "rating_date"), F.lit(0)))
        best = analytics.latest_day_means(days, movies, platform)
        answers += [
            _rows(f"top_{name}_raters", raters[platform], "client_id", F.col("evaluations"), _place("evaluations", "client_id")),
            _number(f"top_{name}_rater_breadth", rated.where(F.col("platform") == platform.name).agg(F.count("*"))),
            _number(f"{name}_latest_day_volume", volume),
            _rows(f"{name}_latest_day_best", best, "name", None, _place("mean", "name")),
        ]
    return reduce(DataFrame.unionByName, answers)


def day_movie_stars(ratings: DataFrame) -> DataFrame:
    """``analytics.day_movie_summary`` and whether the movie got each good rating on the day."""
    return analytics.day_movie_summary(ratings, *[F.coalesce(F.bool_or(F.col("rating") == n), F.lit(False)).alias(f"stars_{n}") for n in GOOD])
