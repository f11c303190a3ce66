"""Compose landing data into the conformed, integrated and loaded star schema.

Everything here is lazy: a query that needs ``ratings`` and ``movies`` plans
the whole path from landing data in one Catalyst plan, so column pruning and
filter pushdown reach the landing scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import NETFLIX, Platform, Star
from reelhouse.operators import conform, integrate
from reelhouse.operators.block_records import DEFAULT_LINES_PER_BUCKET, parse_block_lines, record_lines
from reelhouse.sources.landing import catalog_rows, read_landing, review_rows


@dataclass(frozen=True)
class Landing:
    """The three rating sources in their extracted shapes.

    lines: file_name, line_no, line (block rating text, line by line)
    titles: movie_id, year, title (title catalog)
    reviews: customer_id, product_id, product_title, star_rating, review_date
    """

    lines: DataFrame
    titles: DataFrame
    reviews: DataFrame
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET

    def block_records(self) -> DataFrame:
        """Record lines with their movie id (needs the forward fill)."""
        return parse_block_lines(self.lines, self.lines_per_bucket)

    def block_record_fields(self) -> DataFrame:
        """Record-line fields without the movie id; no shuffle is needed."""
        return record_lines(self.lines)


def landing_from_tables(spark: SparkSession, folder: str, lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET) -> Landing:
    """The sources read from the landing tables in ``folder``."""
    return Landing(
        lines=read_landing(spark, folder, "block_lines"),
        titles=catalog_rows(read_landing(spark, folder, "title_catalog")),
        reviews=review_rows(read_landing(spark, folder, "video_reviews")),
        lines_per_bucket=lines_per_bucket,
    )


@dataclass(frozen=True)
class Conformed:
    """Per-source dimensions and facts."""

    catalog_movies: DataFrame
    block_dates: DataFrame
    block_ratings: DataFrame
    review_movies: DataFrame
    review_dates: DataFrame
    review_ratings: DataFrame


def integrated_star(conformed: Conformed) -> Star:
    """Both sources integrated; no load projection yet."""
    return Star(
        movies=integrate.integrate_movies(conformed.catalog_movies, conformed.review_movies),
        dates=integrate.integrate_dates(conformed.block_dates, conformed.review_dates),
        ratings=integrate.integrate_ratings(conformed.block_ratings, conformed.review_ratings),
    )


def loaded_star(star: Star) -> Star:
    """The rows the warehouse load writes (titles cut, types fixed)."""
    return Star(
        movies=integrate.movies_load_projection(star.movies),
        dates=integrate.dates_load_projection(star.dates),
        ratings=integrate.ratings_load_projection(star.ratings),
    )


class LazyStar:
    """The star over landing sources, each table planned only when first used.

    Behaves like :class:`Star` (``movies``, ``dates``, ``ratings``) but a query
    that reads only ratings never plans the movie or date tables. With
    ``loaded`` the tables are the load projections, else the integrated tables.
    """

    def __init__(self, landing: Landing, loaded: bool = True):
        self.landing = landing
        self.loaded = loaded
        self._tables: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def movies(self) -> DataFrame:
        def build() -> DataFrame:
            movies = integrate.integrate_movies(
                conform.catalog_movie_dimension(self.landing.titles),
                conform.review_movie_dimension(self.landing.reviews),
            )
            return integrate.movies_load_projection(movies) if self.loaded else movies

        return self._get("movies", build)

    @property
    def dates(self) -> DataFrame:
        def build() -> DataFrame:
            dates = integrate.integrate_dates(
                conform.block_time_dimension(self.landing.block_record_fields()),
                conform.review_time_dimension(self.landing.reviews),
            )
            return integrate.dates_load_projection(dates) if self.loaded else dates

        return self._get("dates", build)

    def ratings_of(self, platform: Platform) -> DataFrame:
        """Ratings by one platform's clients, read from that platform's feed alone."""
        if platform == NETFLIX:
            fact = conform.block_rating_fact(self.landing.block_records())
        else:
            fact = conform.review_rating_fact(self.landing.reviews)
        ratings = integrate.integrate_ratings(fact)
        return integrate.ratings_load_projection(ratings) if self.loaded else ratings

    @property
    def ratings(self) -> DataFrame:
        def build() -> DataFrame:
            ratings = integrate.integrate_ratings(
                conform.block_rating_fact(self.landing.block_records()),
                conform.review_rating_fact(self.landing.reviews),
            )
            return integrate.ratings_load_projection(ratings) if self.loaded else ratings

        return self._get("ratings", build)
