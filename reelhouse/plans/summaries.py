"""Summaries of ratings by title and by every combination of a few traits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.spread import dealt_by_client

STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
TRAITS = ("platform", "launch_year", "rating_year")


def title_opinion_shifts(ratings: DataFrame, min_side: int = 10) -> DataFrame:
    """For each movie the day that best parts its whole-star ratings into two levels.

    Among the days with at least ``min_side`` ratings before and from then on, the one that explains
    most of the squared deviations is taken, the earliest on a tie. ``strength`` is the share explained.
    """
    # One row per movie and day, so the windows stay small for the most rated movie as well.
    stars = F.col("rating").cast("long")
    daily = ratings.where(F.col("rating").isin(*STARS)).groupBy("movie_id", F.col("rating_date").alias("day")).agg(
        F.count("*").alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("squares")
    )
    movie = Window.partitionBy("movie_id")
    earlier = movie.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = lambda c: F.sum(c).over(movie)
    sides = daily.select(
        "movie_id", "day", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).alias("s1"), whole("n").alias("n"), whole("s").alias("s"), whole("squares").alias("squares")
    ).withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    # Whole numbers up to the last division, so that equal gains stay equal but for rounding.
    apart = (F.col("n2") * F.col("s1") - F.col("n1") * F.col("s2")).cast("double")
    gain = apart * apart / (F.col("n") * F.col("n1").cast("double") * F.col("n2"))
    possible = sides.where((F.col("n1") >= min_side) & (F.col("n2") >= min_side)).withColumn("gain", gain)
    best = possible.withColumn("most", F.max("gain").over(movie)).where(F.col("gain") >= F.col("most") * (1 - 1e-12))
    chosen = best.groupBy("movie_id").agg(F.min(F.struct("day", "n1", "n2", "s1", "s2", "gain", "n", "s", "squares")).alias("b")).select("movie_id", "b.*")
    deviations = (F.col("n") * F.col("squares") - F.col("s") * F.col("s")) / F.col("n")
    return chosen.select(
        "movie_id",
        F.col("day").alias("shift_day"),
        F.col("n1").alias("before_ratings"),
        F.col("n2").alias("after_ratings"),
        (F.col("s1") / F.col("n1")).alias("before_mean"),
        (F.col("s2") / F.col("n2")).alias("after_mean"),
        F.when(deviations > 0, F.least(F.col("gain") / deviations, F.lit(1.0))).otherwise(0.0).alias("strength"),
    )


def rating_summary_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, clients, movies and mean for every combination of platform, launch year and rating year, with all totals.

    ``grouped_by`` names the columns of a row's grouping; the others are NULL. A NULL launch year has
    rows of its own. Clients are counted where all of a client's rows are: each names the groups it is in
    once, and only the counts move.
    """
    traits = movies.select(F.col("id").alias("movie_id"), F.col("hosted_at").alias("platform"), "launch_year")
    yearly = ratings.withColumn("rating_year", F.year("rating_date"))
    counted = yearly.groupBy("movie_id", "rating_year").agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    counted = counted.join(traits, "movie_id")
    seen = dealt_by_client(yearly.select("movie_id", "rating_year", "client_id").join(traits, "movie_id").select(*TRAITS, "client_id")).distinct()
    # The same numbers as grouping_id() gives: a bit for each column that is left out.
    kept = lambda gid: [F.when(F.lit(gid & (4 >> i) == 0), F.col(c)).alias(c) for i, c in enumerate(TRAITS)]
    groups = F.inline(F.array(*[F.struct(F.lit(gid).cast("long").alias("gid"), *kept(gid)) for gid in range(2 ** len(TRAITS))]))
    gid = F.grouping_id().alias("gid")
    parts = [
        counted.cube(*TRAITS).agg(gid, F.sum("n").alias("ratings"), F.count_distinct("movie_id").alias("movies"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating")),
        seen.select("client_id", groups).distinct().groupBy("gid", *TRAITS).agg(F.count("client_id").alias("clients")),
    ]
    # Both are small. A NULL equals a NULL in groups, other than in joins.
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("gid", *TRAITS)
    merged = both.agg(*[F.max(c).alias(c) for c in ("ratings", "clients", "movies", "mean_rating")])
    # The grouping id has a bit for each column that is left out, the first column's being the highest.
    named = F.concat_ws(",", *[F.when(F.col("gid").bitwiseAND(4 >> i) == 0, F.lit(c)) for i, c in enumerate(TRAITS)])
    return merged.select(named.alias("grouped_by"), *TRAITS, "ratings", "clients", "movies", "mean_rating")
