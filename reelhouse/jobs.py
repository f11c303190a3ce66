"""Runnable jobs: each takes a session and the folder of landing tables.

These are the entry points a scheduler calls. Each one reads the landing
tables it needs from ``folder`` (``<folder>/<table>.parquet``), plans the
star schema lazily and returns the lazy result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import AMAZON, NETFLIX
from reelhouse.operators import conform, quality
from reelhouse.plans import (
    activity,
    analytics,
    audience,
    layout,
    licensing,
    questions,
    recommend,
    returning,
    reviews,
    similarity,
    sketches,
    summaries,
    titles,
    warehouse,
)
from reelhouse.plans.star import LazyStar, landing_from_tables
from reelhouse.session import materialize, scratch_path
from reelhouse.sources.landing import read_landing, review_rows
from reelhouse.streaming.landed import block_record_rows, complete_rows, review_file_rows


def _integrated(spark: SparkSession, folder: str) -> LazyStar:
    return LazyStar(landing_from_tables(spark, folder), loaded=False)


def _star(spark: SparkSession, folder: str) -> LazyStar:
    return LazyStar(landing_from_tables(spark, folder), loaded=True)


# Per-source dimensions and facts.


def review_movie_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return conform.review_movie_dimension(landing_from_tables(spark, folder).reviews)


def review_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return conform.review_time_dimension(landing_from_tables(spark, folder).reviews)


def review_rating_fact(spark: SparkSession, folder: str) -> DataFrame:
    return conform.review_rating_fact(landing_from_tables(spark, folder).reviews)


def catalog_movie_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return conform.catalog_movie_dimension(landing_from_tables(spark, folder).titles)


def block_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return conform.block_time_dimension(landing_from_tables(spark, folder).block_record_fields())


def block_rating_fact(spark: SparkSession, folder: str) -> DataFrame:
    return conform.block_rating_fact(landing_from_tables(spark, folder).block_records())


def integrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _integrated(spark, folder).movies


def integrated_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _integrated(spark, folder).dates


def integrated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _integrated(spark, folder).ratings


def dedup_video_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.dedup_reviews(read_landing(spark, folder, "video_reviews"))


# Constraint checks and quarantines. Reports and quarantines are tables under ``root``, replaced by the next run.


def _written(rows: DataFrame, root: str | None, name: str) -> DataFrame:
    if not root:
        return materialize(rows, name)
    location = f"{root.rstrip('/')}/{name}"
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.parquet(location)


def required_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_column_violations(_integrated(spark, folder))


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_violations(_integrated(spark, folder))


def orphan_rating_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rating_violations(_integrated(spark, folder))


def string_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.string_length_violations(_star(spark, folder))


def star_constraint_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _written(quality.star_constraint_report(_star(spark, folder)), root, "star-constraint-report")


def malformed_block_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Records that cannot be loaded, written to a quarantine table."""
    return _written(quality.malformed_block_records(landing_from_tables(spark, folder).block_records()), root, "malformed-block-records")


def rating_value_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rating_value_repairs(landing_from_tables(spark, folder).block_records())


def review_row_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Review rows that cannot be loaded, written to a quarantine table."""
    return _written(quality.review_row_quarantine(read_landing(spark, folder, "video_reviews")), root, "review-row-quarantine")


# Review exports and landing log.


def category_yearly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.category_yearly_volume(read_landing(spark, folder, "video_reviews"))


def product_edition_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.product_edition_groups(read_landing(spark, folder, "video_reviews"))


def review_helpfulness_by_star(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_helpfulness_by_star(read_landing(spark, folder, "video_reviews"))


def verified_purchase_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.verified_purchase_rating_gap(read_landing(spark, folder, "video_reviews"))


def title_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.title_id_conflicts(
        read_landing(spark, folder, "title_catalog"), read_landing(spark, folder, "video_reviews")
    )


def file_landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.file_landing_summary(read_landing(spark, folder, "file_arrivals"))


# Activity over the loaded ratings.


def client_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return activity.client_activity_span(_star(spark, folder).ratings)


def client_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.client_cohort_retention(_star(spark, folder).ratings)


def platform_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.platform_monthly_activity(_star(spark, folder).ratings)


def monthly_figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    exports = review_rows(read_landing(spark, folder, "video_reviews"), keep=("file_name",)).withColumnRenamed("file_name", "source_file")
    blocks = block_record_rows(landing_from_tables(spark, folder).block_records())
    rows = complete_rows(blocks.unionByName(review_file_rows(exports)))
    return activity.monthly_figure_revisions(rows, read_landing(spark, folder, "file_arrivals"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rating_distribution(_star(spark, folder).ratings)


def rolling_daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_daily_ratings(_star(spark, folder).ratings)


def calendar_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return activity.calendar_gap_days(_star(spark, folder).ratings)


def title_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return activity.title_running_totals(_star(spark, folder).ratings)


def title_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return activity.title_rank_by_year(star.ratings, star.movies)


def rating_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return activity.rating_age_profile(star.ratings, star.movies)


def launch_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return activity.launch_year_profile(star.ratings, star.movies)


def weighted_title_rating(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return activity.weighted_title_rating(star.ratings, star.movies)


def launch_catalog_picks(spark: SparkSession, folder: str, max_picks: int = 50) -> DataFrame:
    star = _star(spark, folder)
    return licensing.launch_catalog_picks(star.ratings, star.movies, max_picks)


def review_term_signals(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_term_signals(read_landing(spark, folder, "video_reviews"))


# Audience and summaries.


def rating_sessions(spark: SparkSession, folder: str, max_gap: int = 7) -> DataFrame:
    return audience.rating_sessions(_star(spark, folder).ratings, max_gap)


def client_lifetime_curve(spark: SparkSession, folder: str, silence: int = 180) -> DataFrame:
    return audience.client_lifetime_curve(_star(spark, folder).ratings, silence)


def client_reach_by_span(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the monthly summary, then answer every span of months from it."""
    return audience.reach_by_span(_written(audience.monthly_returns(_star(spark, folder).ratings), root, "monthly-returns"))


def next_title_chances(spark: SparkSession, folder: str, max_days: int = 30, min_clients: int = 20) -> DataFrame:
    return audience.next_title_chances(_star(spark, folder).ratings, max_days, min_clients)


def title_opinion_shifts(spark: SparkSession, folder: str, min_side: int = 10) -> DataFrame:
    return summaries.title_opinion_shifts(_star(spark, folder).ratings, min_side)


def rating_summary_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return _written(summaries.rating_summary_cube(star.ratings, star.movies), root, "rating-summary")


# Sketches.


def approx_monthly_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_monthly_distinct_clients(_star(spark, folder).ratings)


def approx_title_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_title_rating_quantiles(_star(spark, folder).ratings)


def heavy_hitter_titles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_titles(_star(spark, folder).ratings)


# Market analyses.


def amazon_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.catalog_size(_star(spark, folder).movies, AMAZON)


def netflix_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.catalog_size(_star(spark, folder).movies, NETFLIX)


def catalog_overlap_pct(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.catalog_overlap_pct(_star(spark, folder).movies)


def catalog_overlap_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.catalog_overlap_share(_star(spark, folder).movies)


def exclusive_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.exclusive_catalog_counts(_star(spark, folder).movies)


def platform_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.platform_rating_gap(star.ratings, star.movies)


def peak_launch_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_launch_year(_star(spark, folder).movies)


def netflix_only_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.only_well_rated(star.ratings, star.movies, absent_from=AMAZON)


def amazon_only_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.only_well_rated(star.ratings, star.movies, absent_from=NETFLIX)


def most_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.most_rated_titles(star.ratings, star.movies)


def top_amazon_raters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_raters(_star(spark, folder).ratings_of(AMAZON), AMAZON)


def top_netflix_raters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_raters(_star(spark, folder).ratings_of(NETFLIX), NETFLIX)


def top_amazon_rater_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_rater_breadth(_star(spark, folder).ratings_of(AMAZON), AMAZON)


def top_netflix_rater_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_rater_breadth(_star(spark, folder).ratings_of(NETFLIX), NETFLIX)


def amazon_latest_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_day_volume(_star(spark, folder).ratings, AMAZON)


def netflix_latest_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_day_volume(_star(spark, folder).ratings, NETFLIX)


def amazon_latest_day_best(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.latest_day_best(star.ratings, star.movies, AMAZON)


def netflix_latest_day_best(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.latest_day_best(star.ratings, star.movies, NETFLIX)


def latest_day_own_platform(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_day_own_platform(_star(spark, folder).ratings)


def shared_title_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return analytics.shared_title_rating_gap(star.ratings, star.movies)


# Publishing, staging and loading. Output goes under ``root``; when none is
# given, a new folder under the session's checkpoint root is used.


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or scratch_path(spark, name)


def publish_star_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return warehouse.publish_star_tables(spark, _integrated(spark, folder), _root(spark, root, "published"))


def publish_ordered_star(spark: SparkSession, folder: str, root: str | None = None, files: int = 64) -> DataFrame:
    return layout.publish_ordered_star(spark, _star(spark, folder), _root(spark, root, "ordered"), files)


def register_stage_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    location = _root(spark, root, "published")
    warehouse.publish_star_tables(spark, _integrated(spark, folder), location)
    return warehouse.register_stage_tables(spark, location, warehouse.database_of(location))


def _load(spark: SparkSession, folder: str, table: str, root: str | None) -> DataFrame:
    location = _root(spark, root, "warehouse")
    staged = materialize(getattr(_integrated(spark, folder), table), f"staged-{table}")
    database = warehouse.database_of(location)
    warehouse.create_tables(spark, location, database)
    return warehouse.load_table(spark, table, staged, database)


def load_dates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _load(spark, folder, "dates", root)


def load_movies(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _load(spark, folder, "movies", root)


def load_ratings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _load(spark, folder, "ratings", root)


# A caller-supplied statement; the default lists each platform's catalog size.
DEFAULT_WAREHOUSE_SQL = (
    "SELECT hosted_at, count(*) AS movies FROM movies GROUP BY hosted_at"
)


def run_warehouse_sql(spark: SparkSession, folder: str, query: str = DEFAULT_WAREHOUSE_SQL, root: str | None = None) -> DataFrame:
    location = _root(spark, root, "warehouse")
    database = warehouse.database_of(location)
    warehouse.load_star(spark, _integrated(spark, folder), location, database)
    return warehouse.run_warehouse_sql(spark, query, database)


def market_question_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the warehouse, then answer the sixteen market questions from its tables."""
    location = _root(spark, root, "warehouse")
    loaded = warehouse.load_star(spark, _integrated(spark, folder), location, warehouse.database_of(location))
    return _written(questions.market_answers(loaded.ratings, loaded.movies), root, "market-questions")


# Title identity.


def normalized_title_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return titles.normalized_title_overlap(_star(spark, folder).movies)


def title_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return titles.title_identity_groups(_star(spark, folder).movies, read_landing(spark, folder, "video_reviews"))


# Rating model.


def rating_prediction_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    return recommend.rating_predictions(spark, _star(spark, folder).ratings, _root(spark, model_path, "effects-model"))


def client_recommendations(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return recommend.client_recommendations(spark, star.ratings, star.movies, _root(spark, model_path, "effects-model"))


def client_return_prediction(
    spark: SparkSession,
    folder: str,
    amazon_cutoff: dt.date = returning.AMAZON_CUTOFF,
    netflix_cutoff: dt.date = returning.NETFLIX_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    star, path = _star(spark, folder), _root(spark, model_path, "return-models")
    amazon = returning.client_return_prediction(star.ratings_of(AMAZON), amazon_cutoff, f"{path}/amazon")
    return amazon.union(returning.client_return_prediction(star.ratings_of(NETFLIX), netflix_cutoff, f"{path}/netflix"))


def title_co_rating_similarity(spark: SparkSession, folder: str, min_co: int = 20) -> DataFrame:
    return similarity.co_rating_similarity(_star(spark, folder).ratings, min_co=min_co)
