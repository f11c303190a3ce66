"""Sketch results stay within their stated error of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from reelhouse import jobs
from reelhouse.functions.columns import platform_of
from reelhouse.plans import sketches
from tests.conftest import landing_folder


def test_distinct_clients_within_five_percent(spark):
    ratings = jobs._star(spark, landing_folder("sf0.01")).ratings
    got = sketches.approx_monthly_distinct_clients(ratings).collect()
    distinct = defaultdict(set)
    counts = defaultdict(int)
    for r in ratings.withColumn("platform", platform_of("client_id")).selectExpr(
        "platform", "cast(trunc(rating_date, 'month') as date) as month", "client_id"
    ).collect():
        distinct[(r.platform, r.month)].add(r.client_id)
        counts[(r.platform, r.month)] += 1
    assert len(got) == len(counts)
    for r in got:
        key = (r.platform, r.month)
        assert r.ratings == counts[key]
        assert abs(r.clients_estimate - len(distinct[key])) <= 0.05 * len(distinct[key])


def test_quantiles_within_rank_error(spark):
    ratings = jobs._star(spark, landing_folder("sf0.01")).ratings
    values = defaultdict(list)
    for r in ratings.where("rating is not null").select("movie_id", "rating").collect():
        values[r.movie_id].append(r.rating)
    got = sketches.approx_title_rating_quantiles(ratings).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[r.movie_id])
        n = len(xs)
        assert r.n_ratings == n
        for q, estimate in ((0.5, r.median_estimate), (0.9, r.p90_estimate)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == estimate]
            assert positions, (r.movie_id, estimate)
            slack = max(1, 0.01 * n)
            assert min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters_cover_one_percent(spark):
    ratings = jobs._star(spark, landing_folder("odd")).ratings
    counts = defaultdict(int)
    for r in ratings.select("movie_id").collect():
        counts[r.movie_id] += 1
    total = sum(counts.values())
    got = {r.movie_id: r.est_ratings for r in sketches.heavy_hitter_titles(ratings).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[m] >= 0.009 * total and abs(got[m] - counts[m]) <= 0.001 * total for m in got)
