"""Figure revisions, launch picks and review terms on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from reelhouse import jobs
from reelhouse.plans.activity import monthly_figure_revisions
from reelhouse.plans.licensing import launch_catalog_picks
from reelhouse.plans.reviews import review_term_signals
from tests.conftest import landing_folder


def test_late_files_revise_months(spark):
    day = dt.date
    rows = [("a", day(2015, 1, 3), "AMA1", 4.0), ("a", day(2015, 1, 9), "AMA1", None), ("b", day(2015, 1, 31), "AMA2", 1.0), ("b", day(2015, 2, 1), "AMA2", None), ("c", day(2015, 1, 5), "NET1", 2.0), ("never", day(2015, 1, 5), "AMA3", 5.0)]
    log = [("a", "2015-04-01 00:00:00"), ("a", "2015-02-01 00:00:00"), ("b", "2015-03-31 23:59:59"), ("b", "2015-03-31 23:59:59"), ("c", "2015-03-01 00:00:00")]
    arrivals = spark.createDataFrame(log, "file_name string, at string").selectExpr("file_name", "cast(at as timestamp) AS landed_at")
    found = monthly_figure_revisions(spark.createDataFrame(rows, "source_file string, rating_date date, client_id string, rating double"), arrivals)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("AMAZON", day(2015, 1, 1), day(2015, 2, 1), 2, 2, 4.0, 2 / 3),
            ("AMAZON", day(2015, 1, 1), day(2015, 3, 1), 1, 3, 2.5, 1.0),
            ("AMAZON", day(2015, 2, 1), day(2015, 3, 1), 1, 1, None, 1.0),
            ("NETFLIX", day(2015, 1, 1), day(2015, 3, 1), 1, 1, 2.0, 1.0),
        ],
        key=str,
    )


def test_revisions_end_with_all_ratings(spark):
    found = jobs.monthly_figure_revisions(spark, landing_folder("odd")).collect()
    last = {}
    for r in sorted(found, key=lambda r: r.landed_month):
        assert r.known_ratings > last.get((r.platform, r.rating_month), (0,))[0]
        last[r.platform, r.rating_month] = r.known_ratings, r.known_share
    assert last and {share for _, share in last.values()} == {1.0}


def test_picks_on_known_likes(spark):
    ratings = [("c1", "1", 5.0), ("c1", "1", 5.0), ("c1", "2", 4.0), ("c2", "2", 4.0), ("c3", "3", 5.0), ("c4", "4", 5.0), ("c5", "1", 3.0), ("c6", "9", 5.0), ("c3", "5", 5.0)]
    movies = [("1", "Paper Moons"), ("2", "Harbor Lights"), ("3", "Zest"), ("4", "Iron Orchard"), ("5", None)]
    ratings = spark.createDataFrame(ratings, "client_id string, movie_id string, rating double")
    movies = spark.createDataFrame(movies, "id string, name string")
    wanted = [(1, "Harbor Lights", 2, 2, 0.5), (2, "Iron Orchard", 1, 3, 0.75), (3, "Zest", 1, 4, 1.0)]
    assert list(map(tuple, launch_catalog_picks(ratings, movies).collect())) == wanted
    assert list(map(tuple, launch_catalog_picks(ratings, movies, max_picks=1).collect())) == wanted[:1]
    assert launch_catalog_picks(ratings.limit(0), movies).collect() == []


@pytest.mark.parametrize("folder", ["odd"])
def test_picks_match_brute_force(spark, folder):
    star = jobs._star(spark, landing_folder(folder))
    names = defaultdict(set)
    for m in star.movies.where("name IS NOT NULL").collect():
        names[m.id].add(m.name)
    likes = defaultdict(set)
    for r in star.ratings.where("rating IN (4, 5)").collect():
        for name in names[r.movie_id]:
            likes[name].add(r.client_id)
    wanted = []
    for _ in range(50):
        name = min(likes, key=lambda n: (-len(likes[n]), n))
        served = set(likes[name])
        if not served:
            break
        wanted.append((name, len(served)))
        for clients in likes.values():
            clients -= served
    assert [(r.name, r.new_clients) for r in launch_catalog_picks(star.ratings, star.movies).collect()] == wanted


def test_review_terms(spark):
    bodies = [("a", "GREAT film.<br />Great&nbsp;film", 5), ("a", "GREAT film.<br />Great&nbsp;film", 5), ("b", "Straße, film", 1), ("c", None, 5), ("d", "film", None), ("e", "123 !", 2)]
    reviews = spark.createDataFrame(bodies, "review_id string, review_body string, star_rating int")
    found = {r.term: (r.reviews, r.well_rated, r.lift) for r in review_term_signals(reviews).collect()}
    one = pytest.approx(3.0)
    assert found == {"great": (1, 1, one), "film": (2, 1, pytest.approx(1.5)), "great film": (1, 1, one), "film great": (1, 1, one), "strasse": (1, 0, 0.0), "strasse film": (1, 0, 0.0)}
    assert {r.lift for r in review_term_signals(reviews.where("star_rating < 3")).collect()} == {None}
