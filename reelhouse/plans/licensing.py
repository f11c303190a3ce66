"""Which titles a new service should license first.

Titles are picked one after another, each for the clients whom no earlier pick pleases. Every
client is one row with the titles they like (at most the catalog), so a round filters rows and
counts titles, and never joins or moves likes. The stored rows are written anew whenever half of
them are served, so all rounds that follow read ever less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import discard, materialize

LIKED = (4.0, 5.0)


def launch_catalog_picks(ratings: DataFrame, movies: DataFrame, max_picks: int = 50) -> DataFrame:
    """Up to ``max_picks`` titles that give as many clients as possible one they rated 4 or 5.

    Each pick is the title liked by most clients without one so far, ties going to the smallest
    name. Returns ``pick`` (from 1), ``name``, ``new_clients``, ``covered_clients`` and
    ``covered_share`` of all clients who like any title.
    """
    liked = ratings.where(F.col("rating").isin(*LIKED)).select("client_id", "movie_id").distinct()
    named = liked.join(movies.where("name IS NOT NULL").select(F.col("id").alias("movie_id"), "name"), "movie_id")
    waiting = materialize(named.groupBy("client_id").agg(F.collect_set("name").alias("names")), "liked-titles")
    everyone = stored = waiting.count()
    picks, left, covered = [], waiting, 0
    while covered < everyone and len(picks) < max_picks:
        counts = left.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("clients"))
        best = counts.orderBy(F.desc("clients"), "name").first()
        covered += best.clients
        picks.append((len(picks) + 1, best.name, best.clients, covered, covered / everyone))
        left = left.where(~F.array_contains("names", best.name))
        if 2 * (everyone - covered) <= stored:
            left = materialize(left, "liked-titles")
            discard(waiting)
            waiting, stored = left, everyone - covered
    discard(waiting)
    return ratings.sparkSession.createDataFrame(picks, "pick int, name string, new_clients long, covered_clients long, covered_share double")
