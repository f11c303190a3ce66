"""Market analyses over the loaded star schema.

Each function takes the loaded ``movies`` and/or ``ratings`` tables and returns
a lazy DataFrame. Ratings are the big table; wherever a query joins them to
movies, they are first aggregated per ``movie_id`` (a map-side combined
aggregation), so the join sees one row per movie instead of one per rating and
a hot movie costs no more than any other. Joins carry no broadcast hints:
adaptive execution broadcasts a side only when its measured size is below the
threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.model import AMAZON, NETFLIX, PLATFORMS, Platform
from reelhouse.operators.subqueries import not_in
from reelhouse.session import materialize


def _platform(name: str) -> Platform:
    for p in PLATFORMS:
        if p.name == name:
            return p
    raise ValueError(f"unknown platform {name!r}")


def _other(platform: Platform) -> Platform:
    return NETFLIX if platform == AMAZON else AMAZON


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie_id: rows, non-NULL ratings and their sum."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    )


def catalog_size(movies: DataFrame, platform: Platform) -> DataFrame:
    """Number of movies rows of one platform (rows, not distinct titles)."""
    column = f"movies_available_on_{platform.name.lower()}"
    return movies.where(F.col("hosted_at") == platform.name).agg(F.count("*").alias(column))


def _title_sides(movies: DataFrame) -> DataFrame:
    """Per name (NULL included): movies rows on each platform."""
    return movies.groupBy("name").agg(
        F.count_if(F.col("hosted_at") == AMAZON.name).alias("amazon_rows"),
        F.count_if(F.col("hosted_at") == NETFLIX.name).alias("netflix_rows"),
    )


def catalog_overlap_pct(movies: DataFrame) -> DataFrame:
    """Same-title (block, review) catalog pairs as a percentage of review catalog rows.

    The pair count of a many-to-many self-join on name is the sum over names of
    the product of the per-platform row counts, so no pairs are materialised.
    Can exceed 100; NULL when the review catalog is empty.
    """
    sides = _title_sides(movies)
    pairs = F.sum(F.when(F.col("name").isNotNull(), F.col("amazon_rows") * F.col("netflix_rows")).otherwise(0))
    return sides.agg(
        (F.try_divide(pairs, F.sum("amazon_rows")) * F.lit(100)).cast("double").alias("percentagem")
    )


def catalog_overlap_share(movies: DataFrame) -> DataFrame:
    """Share of review catalog rows whose exact title also exists in the block catalog."""
    sides = _title_sides(movies)
    matched = F.sum(
        F.when(F.col("name").isNotNull() & (F.col("netflix_rows") > 0), F.col("amazon_rows")).otherwise(0)
    )
    return sides.agg(
        (F.try_divide(matched, F.sum("amazon_rows")) * F.lit(100)).cast("double").alias("percentagem")
    )


def exclusive_catalog_counts(movies: DataFrame) -> DataFrame:
    """Per platform: distinct titles, titles shared with the other platform, exclusive titles."""
    sides = _title_sides(movies.where(F.col("name").isNotNull()))
    both = (F.col("amazon_rows") > 0) & (F.col("netflix_rows") > 0)
    totals = sides.agg(
        F.count_if(F.col("amazon_rows") > 0).alias("amazon_titles"),
        F.count_if(F.col("netflix_rows") > 0).alias("netflix_titles"),
        F.count_if(both).alias("shared"),
    )
    per_platform = F.explode(
        F.array(
            F.struct(F.lit(AMAZON.name).alias("platform"), F.col("amazon_titles").alias("titles")),
            F.struct(F.lit(NETFLIX.name).alias("platform"), F.col("netflix_titles").alias("titles")),
        )
    ).alias("p")
    return totals.select(per_platform, "shared").select(
        "p.platform",
        "p.titles",
        "shared",
        (F.col("p.titles") - F.col("shared")).alias("exclusive"),
    )


def platform_rating_gap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean review-platform rating minus mean block-platform rating, to two places.

    A rating is attributed to every movies row with its id (so an id on both
    platforms counts on both); means are weighted per rating.
    """
    return rating_gap(ratings_per_movie(ratings), movies)


def rating_gap(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """The same from ``ratings_per_movie``."""
    joined = per_movie.join(movies.select(F.col("id").alias("movie_id"), "hosted_at"), "movie_id")

    def mean(platform: Platform):
        on = F.col("hosted_at") == platform.name
        return F.try_divide(
            F.sum(F.when(on, F.col("rating_sum"))), F.sum(F.when(on, F.col("rated")))
        )

    gap = mean(AMAZON) - mean(NETFLIX)
    return joined.agg(F.round(gap, 2).cast("double").alias("avg_evaluation_diff_plataforms"))


def peak_launch_year(movies: DataFrame) -> DataFrame:
    """Launch year with the most catalog rows; ties to the smallest year.

    Rows are grouped by launch_year and only non-NULL years are counted, so the
    NULL group scores 0 and wins only when it is the only group.
    """
    per_year = movies.groupBy("launch_year").agg(F.count("launch_year").alias("n"))
    order = F.struct(F.col("n"), -F.col("launch_year"))
    return per_year.agg(F.max_by("launch_year", order).cast("int").alias("year_with_most_launches"))


def only_well_rated(ratings: DataFrame, movies: DataFrame, absent_from: Platform) -> DataFrame:
    """Distinct (title, rating) with a rating of exactly 4 or 5, for titles absent
    from one platform's catalog (SQL NOT IN semantics on the name)."""
    return well_rated_titles(ratings.where(F.col("rating").isin(4.0, 5.0)).select("movie_id", "rating").distinct(), movies, absent_from)


def well_rated_titles(well: DataFrame, movies: DataFrame, absent_from: Platform) -> DataFrame:
    """The same from the distinct ``movie_id`` and ``rating`` of the good ratings."""
    named = well.join(
        movies.select(F.col("id").alias("movie_id"), F.col("name").alias("movie_name")), "movie_id"
    ).select("movie_name", "rating")
    other_names = movies.where(F.col("hosted_at") == absent_from.name).select("name")
    return not_in(named, "movie_name", other_names, "name").distinct()


def most_rated_titles(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most ratings, merging ids and platforms that share a title."""
    return busiest_titles(ratings_per_movie(ratings), movies, k)


def busiest_titles(per_movie: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The same from ``ratings_per_movie``."""
    per_name = (
        per_movie.join(movies.select(F.col("id").alias("movie_id"), "name"), "movie_id")
        .groupBy("name")
        .agg(F.sum("rows").alias("movie_evaluations"))
    )
    return per_name.orderBy(F.col("movie_evaluations").desc(), F.col("name").asc_nulls_last()).limit(k)


def top_raters(ratings: DataFrame, platform: Platform, k: int = 5) -> DataFrame:
    """The ``k`` clients of a platform with the most ratings; ties by client_id text."""
    own = ratings.where(F.col("client_id").startswith(platform.client_prefix))
    return busiest_clients(ratings_per_client(own), platform, k)


def ratings_per_client(ratings: DataFrame) -> DataFrame:
    """Per client_id: ``evaluations``."""
    return ratings.groupBy("client_id").agg(F.count("*").alias("evaluations"))


def busiest_clients(per_client: DataFrame, platform: Platform, k: int = 5) -> DataFrame:
    """The top raters from ``ratings_per_client``."""
    own = per_client.where(F.col("client_id").startswith(platform.client_prefix))
    return own.orderBy(F.col("evaluations").desc(), F.col("client_id").asc()).limit(k)


def top_rater_breadth(ratings: DataFrame, platform: Platform, k: int = 5) -> DataFrame:
    """Distinct movies rated by the ``k`` most active clients of a platform, as one number.

    The top clients are at most ``k`` rows, so the semi join broadcasts a side of
    known, fixed size.
    """
    top = F.broadcast(top_raters(ratings, platform, k).select("client_id"))
    return ratings.join(top, "client_id", "left_semi").agg(
        F.count_distinct("movie_id").alias("evaluted_products_top_evaluators")
    )


def day_movie_summary(ratings: DataFrame, *more: Column) -> DataFrame:
    """Per rating day and movie: rows, non-NULL ratings, their sum, rows per platform, and further aggregates.

    Its size is bounded by days times movies, far below the rating count, and
    both the choice of the latest day and the ranking read it, so it is
    computed once and written under the checkpoint root rather than derived
    from the ratings twice.
    """
    summary = ratings.groupBy("rating_date", "movie_id").agg(
        F.count("*").alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        *[
            F.count_if(F.col("client_id").startswith(p.client_prefix)).alias(f"{p.client_prefix}_rows")
            for p in PLATFORMS
        ],
        *more,
    )
    return materialize(summary, "day-movie-summary")


def _latest_day(summary: DataFrame, platform: Platform):
    return summary.where(F.col(f"{platform.client_prefix}_rows") > 0).select(F.max("rating_date")).scalar()


def latest_day_volume(ratings: DataFrame, platform: Platform) -> DataFrame:
    """Rating rows of both platforms on the latest day that has a rating of ``platform``."""
    own = F.col("client_id").startswith(platform.client_prefix)
    per_day = ratings.groupBy("rating_date").agg(F.count("*").alias("rows"), F.bool_or(own).alias("own"))
    return per_day.where("own").agg(
        F.coalesce(F.max_by("rows", "rating_date"), F.lit(0)).alias("most_recent_evaluations")
    )


def latest_day_best(ratings: DataFrame, movies: DataFrame, platform: Platform, k: int = 10) -> DataFrame:
    """Titles with the best mean rating on that day, ratings of both platforms counted."""
    return latest_day_means(day_movie_summary(ratings), movies, platform, k).select(F.col("name").alias("top_10_rating"))


def latest_day_means(summary: DataFrame, movies: DataFrame, platform: Platform, k: int = 10) -> DataFrame:
    """The same titles (``name``) with their ``mean``, best first, from a ``day_movie_summary``.

    NULL means rank last and ties go to the smaller name.
    """
    day = _latest_day(summary, platform)
    per_name = (
        summary.where(F.col("rating_date") == day)
        .join(movies.select(F.col("id").alias("movie_id"), "name"), "movie_id")
        .groupBy("name")
        .agg(F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean"))
    )
    return per_name.orderBy(F.col("mean").desc_nulls_last(), F.col("name").asc_nulls_last()).limit(k)


def latest_day_own_platform(ratings: DataFrame) -> DataFrame:
    """Per platform, its own ratings on its own latest rating day: rows and distinct movies."""
    labelled = ratings.select(
        F.when(F.col("client_id").startswith(AMAZON.client_prefix), F.lit(AMAZON.name))
        .when(F.col("client_id").startswith(NETFLIX.client_prefix), F.lit(NETFLIX.name))
        .alias("platform"),
        "rating_date",
        "movie_id",
    ).where(F.col("platform").isNotNull())
    latest = labelled.groupBy("platform").agg(F.max("rating_date").alias("rating_date"))
    # At most one row per platform, so the broadcast side is bounded by the platform count.
    on_day = labelled.join(F.broadcast(latest), ["platform", "rating_date"], "left_semi")
    return on_day.groupBy("platform").agg(
        F.max("rating_date").alias("latest_day"),
        F.count("*").alias("evaluations"),
        F.count_distinct("movie_id").alias("distinct_movies"),
    )


def shared_title_rating_gap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title with movies rows on both platforms: mean rating on each and the gap."""
    per_movie = ratings_per_movie(ratings)
    joined = movies.select(F.col("id").alias("movie_id"), "name", "hosted_at").where(
        F.col("name").isNotNull()
    ).join(per_movie, "movie_id", "left")

    def on(p: Platform):
        return F.col("hosted_at") == p.name

    per_name = joined.groupBy("name").agg(
        F.count_if(on(AMAZON)).alias("amazon_rows"),
        F.count_if(on(NETFLIX)).alias("netflix_rows"),
        F.sum(F.when(on(AMAZON), F.col("rating_sum"))).alias("amazon_sum"),
        F.sum(F.when(on(NETFLIX), F.col("rating_sum"))).alias("netflix_sum"),
        F.coalesce(F.sum(F.when(on(AMAZON), F.col("rated"))), F.lit(0)).alias("amazon_ratings"),
        F.coalesce(F.sum(F.when(on(NETFLIX), F.col("rated"))), F.lit(0)).alias("netflix_ratings"),
    )
    amazon_mean = F.try_divide(F.col("amazon_sum"), F.nullif(F.col("amazon_ratings"), F.lit(0)))
    netflix_mean = F.try_divide(F.col("netflix_sum"), F.nullif(F.col("netflix_ratings"), F.lit(0)))
    return per_name.where((F.col("amazon_rows") > 0) & (F.col("netflix_rows") > 0)).select(
        "name",
        amazon_mean.alias("amazon_mean"),
        netflix_mean.alias("netflix_mean"),
        F.col("amazon_ratings").cast("long").alias("amazon_ratings"),
        F.col("netflix_ratings").cast("long").alias("netflix_ratings"),
        (amazon_mean - netflix_mean).alias("gap"),
    )
