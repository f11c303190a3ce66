"""Analyses and checks over small landing tables, against answers worked out by hand.

All titles, clients, reviews and ratings are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse import jobs
from reelhouse.sources.landing import LANDING_SCHEMAS
from tests.compare import assert_same_rows

LONG = "P" * 101
NETFLIX, AMAZON = "NETFLIX", "AMAZON"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2004-{text}")


def review(number, customer, product, parent, title, category, stars, helpful, total, verified, date):
    return (f"R{number}", "US", customer, product, parent, title, category, stars, helpful, total, "N", verified, "head", "body", date, "a.tsv")


FIRST = ["1:", "7,4,2004-01-30", "7,4,2004-01-30", "8,2,2004-02-01", "2:", "7,5,2004-02-01", "8,x,2004-02-01\r", "9,6,2004-02-03"]
FIRST += [",3,2004-02-03", "9,3,2004-02-30", "   ", "99:", "9,1,2004-02-03"]
REVIEWS = [
    review(1, 1, "B1", 10, "Harbor", "Video", 5, 3, 4, "Y", "2004-02-03"),
    review(2, 1, "B2", 10, "Harbor [DVD]", "Video", 2, 0, 0, "N", "2004-02-04"),
    review(3, 2, "B2", 10, "Harbor [DVD]", "Video", None, 1, 2, "Y", "2004-02-04"),
    review(4, None, LONG, 11, "Tide", "DVD", 4, 0, 1, "Y", "2005-01-01"),
    review(5, 3, None, 11, "Tide", "DVD", 4, 0, 1, "N", "2005-01-01"),
    review(6, 3, "4", 11, "Tide", "DVD", 3, 0, 0, "N", "2005-02-30"),
    review(7, 3, "B2", 10, "Zeal", "Video", 5, 1, 1, "N", "2004-02-04"),
]
LANDED = [dt.datetime(2006, month, 1) for month in (1, 2, 3)]
TABLES = {
    "block_lines": [("f1", i, line) for i, line in enumerate(FIRST, 1)] + [("f2", 1, "9,1,2004-02-01")],
    "title_catalog": [
        (1, 2000, "Harbor"),
        (2, 2000, "Salt"),
        (3, 1990, "Harbor"),
        (4, None, "Dusk"),
        (5, 1990, "Unrated"),
        (5, 1990, "Unrated II"),
        (6, 2001, None),
    ],
    # A review that the export repeats is one review, but two ratings.
    "video_reviews": REVIEWS + REVIEWS[:1],
    "file_arrivals": [("f1", "ratings", LANDED[0]), ("f1", "ratings", LANDED[0]), ("f1", "ratings", LANDED[2]), ("a.tsv", "reviews", LANDED[1])],
}

REQUIRED = {"dates": ["date", "day", "month", "year"], "movies": ["id", "name", "hosted_at"], "ratings": ["rating_date", "client_id", "movie_id"]}
OVERALL = 38 / 9
WANTED = {
    "dedup_video_reviews": REVIEWS,
    "catalog_overlap_share": [(25.0,)],
    "exclusive_catalog_counts": [(AMAZON, 3, 1, 2), (NETFLIX, 4, 1, 3)],
    "latest_day_own_platform": [(AMAZON, day("02-04"), 3, 1), (NETFLIX, day("02-03"), 2, 2)],
    "shared_title_rating_gap": [("Harbor", 5.0, 10 / 3, 2, 3, 5 / 3)],
    "required_column_violations": [(table, column, int(column == "name")) for table, columns in REQUIRED.items() for column in columns],
    "duplicate_key_violations": [("movies", "4", 2)],
    "orphan_rating_violations": [("movie_id", "99", 1)],
    "string_length_violations": [
        ("movies", "id", 100, 1),
        ("movies", "name", 255, 0),
        ("movies", "hosted_at", 100, 0),
        ("ratings", "client_id", 100, 0),
        ("ratings", "movie_id", 100, 0),
    ],
    "star_constraint_report": [
        ("dates", "not_null", 0, True),
        ("dates", "primary_key", 0, False),
        ("movies", "not_null", 1, True),
        ("movies", "primary_key", 1, False),
        ("movies", "length", 1, True),
        ("ratings", "not_null", 0, True),
        ("ratings", "length", 0, True),
        ("ratings", "foreign_key_movies", 1, False),
        ("ratings", "foreign_key_dates", 0, False),
    ],
    "malformed_block_records": [
        ("f1", 7, "8,x,2004-02-01", "bad_rating"),
        ("f1", 8, "9,6,2004-02-03", "out_of_range"),
        ("f1", 9, ",3,2004-02-03", "no_client"),
        ("f1", 10, "9,3,2004-02-30", "bad_date"),
        ("f1", 11, "   ", "blank"),
        ("f2", 1, "9,1,2004-02-01", "no_movie"),
    ],
    "review_row_quarantine": [("R3", "a.tsv", "no_rating"), ("R4", "a.tsv", "no_customer"), ("R5", "a.tsv", "no_product"), ("R6", "a.tsv", "bad_date")],
    "category_yearly_volume": [("Video", 2004, 4, 3, 2, 4.0), ("DVD", 2005, 2, 1, 1, 4.0)],
    "product_edition_groups": [(10, 2, 3, "Harbor", 4, 4.0), (11, 2, 1, "Tide", 3, 11 / 3)],
    "review_helpfulness_by_star": [(5, 2, 4, 5, 0.8), (4, 2, 0, 2, 0.0), (3, 1, 0, 0, None), (2, 1, 0, 0, None), (None, 1, 1, 2, 0.5)],
    "verified_purchase_rating_gap": [("Video", 1, 2, 5.0, 3.5, 1.5), ("DVD", 1, 2, 4.0, 3.5, 0.5)],
    "title_id_conflicts": [
        (NETFLIX, "id_many_titles", "5", 2),
        (NETFLIX, "title_many_ids", "Harbor", 2),
        (AMAZON, "id_many_titles", "B2", 2),
        (AMAZON, "title_many_ids", "Tide", 2),
    ],
    "file_landing_summary": [("f1", "ratings", 2, 3, LANDED[0], LANDED[2]), ("a.tsv", "reviews", 1, 1, LANDED[1], LANDED[1])],
    "client_activity_span": [
        ("NET7", day("01-30"), day("02-01"), 3, 2, 13 / 3),
        ("NET8", day("02-01"), day("02-01"), 2, 2, 2.0),
        ("NET9", day("02-03"), day("02-03"), 2, 2, 3.5),
        ("AMA1", day("02-03"), day("02-04"), 3, 2, 4.0),
        ("AMA2", day("02-04"), day("02-04"), 1, 1, None),
        ("AMA3", day("02-04"), day("02-04"), 1, 1, 5.0),
    ],
    "client_cohort_retention": [(day("01-01"), 0, 1, 1), (day("01-01"), 1, 1, 1), (day("02-01"), 0, 5, 5)],
    "platform_monthly_activity": [(NETFLIX, day("01-01"), 2, 1, 1, 4.0), (NETFLIX, day("02-01"), 5, 3, 3, 3.5), (AMAZON, day("02-01"), 5, 3, 2, 4.25)],
    "rating_distribution": [(NETFLIX, stars, n, n / 7) for stars, n in ((4.0, 2), (2.0, 1), (5.0, 1), (6.0, 1), (1.0, 1), (None, 1))]
    + [(AMAZON, stars, n, n / 5) for stars, n in ((5.0, 3), (2.0, 1), (None, 1))],
    "rolling_daily_ratings": [
        (NETFLIX, day("01-30"), 2, 2.0),
        (NETFLIX, day("01-31"), 0, 1.0),
        (NETFLIX, day("02-01"), 3, 5 / 3),
        (NETFLIX, day("02-02"), 0, 1.25),
        (NETFLIX, day("02-03"), 2, 1.4),
        (AMAZON, day("02-03"), 2, 2.0),
        (AMAZON, day("02-04"), 3, 2.5),
    ],
    "calendar_gap_days": [(NETFLIX, day("01-31")), (NETFLIX, day("02-02"))],
    "title_running_totals": [
        ("1", day("01-30"), 2, 2),
        ("1", day("02-01"), 1, 3),
        ("2", day("02-01"), 2, 2),
        ("2", day("02-03"), 1, 3),
        ("99", day("02-03"), 1, 1),
        ("B1", day("02-03"), 2, 2),
        ("B2", day("02-04"), 3, 3),
    ],
    "rating_age_profile": [(4, 6, 4.2)],
    "launch_year_profile": [(2000, 2, 2, 6, 4.2), (1990, 2, 0, 0, None), (2001, 1, 0, 0, None)],
    "weighted_title_rating": [
        (name, votes, mean, (votes * mean + 100 * OVERALL) / (votes + 100)) for name, votes, mean in (("Harbor", 5, 4.0), ("Salt", 2, 5.5), ("Harbor [DVD]", 2, 3.5))
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, LANDING_SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", WANTED)
def test_worked_example(spark, folder, job):
    assert_same_rows(getattr(jobs, job)(spark, folder).collect(), WANTED[job], job)
