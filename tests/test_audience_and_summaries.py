"""Audience and summary analyses against plain Python versions, on small made-up ratings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from reelhouse.model import DATES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA, Star
from reelhouse.plans import summaries
from reelhouse.plans.layout import publish_ordered_star
from reelhouse.plans.titles import misspelled_title_matches
from tests.compare import assert_same_rows

START = dt.date(2004, 1, 1)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    clients = [f"{p}{i}" for p in ("NET", "AMA") for i in range(25)]
    made = [
        (START + dt.timedelta(int(pick.random() ** 2 * 900)), pick.choice(clients), f"m{int(pick.random() ** 2 * 12)}", pick.choice([1.0, 2.0, 4.0, 5.0, 5.0, 4.5, None]))
        for _ in range(1500)
    ]
    # A client with very many ratings, and repeated rows.
    made += [(START + dt.timedelta(i % 97 * 5), "NETheavy", f"m{i % 13}", float(1 + i % 5)) for i in range(1200)]
    return made + made[:40]


@pytest.fixture(scope="module")
def ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA).repartition(4).cache()


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_title_opinion_shifts(spark, ratings, rows):
    own = defaultdict(list)
    for day, _, movie, rating in rows:
        if rating in (1, 2, 3, 4, 5):
            own[movie].append((day, int(rating)))
    wanted = []
    for movie, rated in own.items():
        splits = []
        for split in sorted({d for d, _ in rated}):
            before, after = [r for d, r in rated if d < split], [r for d, r in rated if d >= split]
            if min(len(before), len(after)) >= 10:
                gain = len(before) * len(after) / len(rated) * (mean(before) - mean(after)) ** 2
                splits.append((-round(gain, 9), split, len(before), len(after), mean(before), mean(after), gain))
        if splits:
            _, split, n1, n2, m1, m2, gain = min(splits)
            total = sum((r - mean([r for _, r in rated])) ** 2 for _, r in rated)
            wanted.append((movie, split, n1, n2, m1, m2, gain / total if total else 0.0))
    assert_same_rows(summaries.title_opinion_shifts(ratings).collect(), wanted)
    # A planted shift, and a title that everyone always rated alike.
    planted = [(START + dt.timedelta(i), "NET1", "up", 2.0 if i < 30 else 5.0) for i in range(60)] + [(START + dt.timedelta(i), "NET1", "flat", 3.0) for i in range(60)]
    found = {r.movie_id: (r.shift_day, r.strength) for r in summaries.title_opinion_shifts(spark.createDataFrame(planted, RATINGS_SCHEMA)).collect()}
    assert found == {"up": (START + dt.timedelta(30), 1.0), "flat": (START + dt.timedelta(10), 0.0)}


def test_rating_summary_cube(spark, ratings, rows):
    movies = [(f"m{i}", f"Title {i}", None if i % 4 == 0 else 2000 + i % 3, "NETFLIX" if i % 2 else "AMAZON") for i in range(12)] + [("m1", "Again", None, "NETFLIX")]
    groups = defaultdict(list)
    for day, client, movie, rating in rows:
        for _, _, year, platform in (m for m in movies if m[0] == movie):
            values = {"platform": platform, "launch_year": year, "rating_year": day.year}
            for n in range(4):
                for names in combinations(values, n):
                    groups[(",".join(names), *(values[c] if c in names else None for c in values))].append((client, movie, rating))
    wanted = [(*key, len(g), len({c for c, _, _ in g}), len({m for _, m, _ in g}), mean([r for _, _, r in g])) for key, g in groups.items()]
    assert_same_rows(summaries.rating_summary_cube(ratings, spark.createDataFrame(movies, MOVIES_SCHEMA)).collect(), wanted)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_titles_match_brute_force(spark):
    pick = random.Random(9)
    names = ["".join(pick.choices("abé ", k=pick.randint(5, 34))).strip() + pick.choice(["", " 2", " ii"]) for _ in range(120)]

    def mistyped(name):
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(name))
            name = name[:at] + pick.choice(["", "x", "ab", "3"]) + name[at + pick.randint(0, 1) :]
        return name or "x"

    movies = [(str(i), n, 2000, "NETFLIX") for i, n in enumerate(names)] + [(f"B{i}", mistyped(n), None, "AMAZON") for i, n in enumerate(names * 3)] + [("0", None, None, "AMAZON")]
    plain = lambda platform: {" ".join(n.split()) for _, n, _, p in movies if p == platform and n} - {""}
    digits = lambda text: [c for c in text if c in "0123456789"]
    wanted = [(a, n, edits(a, n)) for a in plain("AMAZON") for n in plain("NETFLIX") if digits(a) == digits(n) and 1 <= edits(a, n) <= max(len(a), len(n)) // 10]
    assert len(wanted) > 50
    assert_same_rows(misspelled_title_matches(spark.createDataFrame(movies, MOVIES_SCHEMA)).collect(), wanted)


def test_ordered_files_let_readers_skip(spark, tmp_path):
    pick = random.Random(1)
    made = [
        (START + dt.timedelta(int(pick.random() ** 0.5 * 700)), f"NET{int(pick.random() ** 2 * 900)}", "hot" if pick.random() < 0.1 else f"m{int(pick.random() ** 2 * 200)}", 3.0)
        for _ in range(30_000)
    ]
    movies = spark.createDataFrame([(str(i), f"{pick.random()}", 2000, "NETFLIX") for i in range(500)], MOVIES_SCHEMA)
    dates = spark.createDataFrame([(START + dt.timedelta(i), 1, 1, 2004) for i in pick.sample(range(700), 700)], DATES_SCHEMA)
    star = Star(movies, dates, spark.createDataFrame(made, RATINGS_SCHEMA))
    for _ in range(2):
        listed = publish_ordered_star(spark, star, str(tmp_path)).collect()
    for table, column in (("movies", "name"), ("dates", "date")):
        files = sorted((r.file_path, r.min_value, r.max_value) for r in listed if r.table_name == table)
        assert all(a[2] <= b[1] for a, b in zip(files, files[1:]))
    for place, column in enumerate(("rating_date", "client_id", "movie_id")):
        files = [r for r in listed if r.column_name == column]
        assert len(files) == 64 and sum(r.row_count for r in files) == len(made)
        assert max(r.row_count for r in files) < 1.5 * len(made) / 64
        values = {str(row[place]) for row in made}
        held = sum(r.min_value <= v <= r.max_value for v in values for r in files)
        assert held / len(values) <= 64 / 3
    assert_same_rows(spark.read.parquet(f"{tmp_path}/ratings").collect(), made)
