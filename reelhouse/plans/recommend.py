"""A rating model of client and movie effects, its evaluation, and recommendations.

The model predicts ``mu + client_effect + movie_effect``: the global mean, a
per-movie deviation shrunk towards 0 by ``movie_reg`` pseudo-ratings, and a
per-client deviation from that, shrunk by ``client_reg``. Fitting is two
grouped aggregations over the ratings, so it scales like any aggregation: a hot
movie or a heavy client is one partial sum per task. The effects are saved as
Parquet tables and read back for scoring.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.model import NETFLIX
from reelhouse.operators.ordering import global_positions
from reelhouse.operators.spread import join_spread
from reelhouse.session import materialize

HOLDOUT_START = dt.date(2006, 10, 1)
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


@dataclass(frozen=True)
class EffectsModel:
    """Global mean and the per-movie and per-client effects."""

    mean: DataFrame  # one row: mu
    movies: DataFrame  # movie_id, movie_effect
    clients: DataFrame  # client_id, client_effect

    def save(self, path: str) -> None:
        self.mean.write.mode("overwrite").parquet(f"{path}/mean")
        self.movies.write.mode("overwrite").parquet(f"{path}/movies")
        self.clients.write.mode("overwrite").parquet(f"{path}/clients")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EffectsModel":
        return EffectsModel(
            mean=spark.read.parquet(f"{path}/mean"),
            movies=spark.read.parquet(f"{path}/movies"),
            clients=spark.read.parquet(f"{path}/clients"),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Rows whose client and movie both have effects, with ``prediction`` clipped to 1..5."""
        mu = self.mean.select("mu").scalar()
        scored = join_spread(rows, self.movies, "movie_id", "client_id").join(self.clients, "client_id")
        raw = mu + F.col("movie_effect") + F.col("client_effect")
        return scored.withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))).drop(
            "movie_effect", "client_effect"
        )


def block_star_ratings(ratings: DataFrame) -> DataFrame:
    """Block-platform ratings with a whole star from 1 to 5."""
    return ratings.where(
        F.col("client_id").startswith(NETFLIX.client_prefix) & F.col("rating").isin(*WHOLE_STARS)
    )


def fit_effects(train: DataFrame, movie_reg: float = 25.0, client_reg: float = 10.0) -> EffectsModel:
    """Fit the shrunk movie and client effects on ``train`` (client_id, movie_id, rating)."""
    mean = train.agg(F.avg("rating").alias("mu"))
    mu = mean.select("mu").scalar()
    movies = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count("*") + F.lit(movie_reg))).alias("movie_effect")
    )
    clients = (
        join_spread(train, movies, "movie_id", "client_id")
        .groupBy("client_id")
        .agg((F.sum(F.col("rating") - mu - F.col("movie_effect")) / (F.count("*") + F.lit(client_reg))).alias("client_effect"))
    )
    return EffectsModel(mean=mean, movies=movies, clients=clients)


def split_holdout(ratings: DataFrame, start: dt.date = HOLDOUT_START) -> tuple[DataFrame, DataFrame]:
    """(training, hold-out): block star ratings before and from ``start``."""
    rows = block_star_ratings(ratings)
    return rows.where(F.col("rating_date") < F.lit(start)), rows.where(F.col("rating_date") >= F.lit(start))


def rating_predictions(spark: SparkSession, ratings: DataFrame, model_path: str) -> DataFrame:
    """Train on ratings before the hold-out day, save the model, predict the hold-out rows.

    Returns client_id, movie_id, rating_date, rating and prediction for every
    hold-out row whose client and movie both occur in training.
    """
    train, holdout = split_holdout(materialize(block_star_ratings(ratings), "star-ratings"))
    fit_effects(train).save(model_path)
    model = EffectsModel.load(spark, model_path)
    return model.predict(holdout).select("client_id", "movie_id", "rating_date", "rating", "prediction")


def movie_mean_predictions(ratings: DataFrame) -> DataFrame:
    """The comparison: each hold-out row predicted by its movie's mean training rating."""
    train, holdout = split_holdout(ratings)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))
    clients = train.select("client_id").distinct()
    return holdout.join(means, "movie_id").join(clients, "client_id", "left_semi")


def rmse(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))


def titled_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """client_id, title and rating: each rating once for every title its movie id goes by.

    Ids that share a title, on one platform or both, count as the same film. The title is NULL
    where the catalog has none, so that no client is lost.
    """
    titles = movies.select(F.col("id").alias("movie_id"), F.col("name").alias("title")).dropna().distinct()
    return join_spread(ratings, titles, "movie_id", "client_id", "left").select("client_id", "title", "rating")


def client_recommendations(
    spark: SparkSession, ratings: DataFrame, movies: DataFrame, model_path: str, k: int = 10
) -> DataFrame:
    """For every client of either platform, the ``k`` best-scored titles it has not rated under any id.

    The model is fitted on the titles' whole-star ratings and saved under ``model_path``.
    """
    titled = materialize(titled_ratings(ratings, movies), "titled-ratings")
    by_title = titled.where(F.col("title").isNotNull()).withColumnRenamed("title", "movie_id")
    fit_effects(by_title.where(F.col("rating").isin(*WHOLE_STARS))).save(model_path)
    model = EffectsModel.load(spark, model_path)
    clients = titled.select("client_id").distinct()
    return recommend_unrated(model, by_title, clients, k).withColumnRenamed("movie_id", "title")


def recommend_unrated(model: EffectsModel, ratings: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    """For every one of ``clients``, the ``k`` best-scored movies of the model it has not rated.

    With additive effects every client ranks movies in the same order (by movie
    effect, ties by id), so a client's answer is the first ``k`` positions of
    that order that it has not rated. A rated movie at position ``s`` that is
    the ``j``-th rated one of the client can only displace an answer when
    fewer than ``k`` unrated positions precede it (``s - j < k``); with ``q``
    such movies the answer is exactly positions ``1 .. k + q`` minus them. The
    work per client is bounded by its ratings, and no client is paired with
    the whole catalog. A client without an effect counts as an average one.
    """
    mu = model.mean.select("mu").scalar()
    ranked = materialize(
        global_positions(model.movies, [F.col("movie_effect").desc(), F.col("movie_id")]), "movie-positions"
    )
    catalog_size = ranked.select(F.coalesce(F.max("position"), F.lit(0))).scalar()
    rated = join_spread(
        ratings.select("client_id", "movie_id").distinct(), ranked.select("movie_id", "position"), "movie_id", "client_id"
    )
    per_client = Window.partitionBy("client_id").orderBy("position")
    displacing = (
        rated.withColumn("j", F.row_number().over(per_client))
        .where(F.col("position") - F.col("j") < k)
        .select("client_id", "position")
    )
    extra = displacing.groupBy("client_id").agg(F.count("*").alias("q"))
    last = F.least(F.lit(k) + F.coalesce("q", F.lit(0)), catalog_size).cast("int")
    slots = (
        clients.join(extra, "client_id", "left")
        .where(catalog_size > 0)
        .select("client_id", F.explode(F.sequence(F.lit(1), last)).alias("position"))
    )
    chosen = slots.join(displacing, ["client_id", "position"], "left_anti")
    # All clients share the same few positions.
    return (
        join_spread(chosen, ranked, "position", "client_id")
        .join(model.clients, "client_id", "left")
        .select(
            "client_id",
            F.row_number().over(Window.partitionBy("client_id").orderBy("position")).alias("recommendation_rank"),
            "movie_id",
            (mu + F.coalesce("client_effect", F.lit(0.0)) + F.col("movie_effect")).alias("score"),
        )
    )
