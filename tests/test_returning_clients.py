"""The return model against the rate of its quarter, and against ratings it must not see."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans.returning import NETFLIX_CUTOFF, client_return_prediction
from tests.conftest import landing_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_the_share_of_returned(spark, tmp_out, folder):
    found = jobs.client_return_prediction(spark, landing_folder(folder), model_path=tmp_out + "/m").toPandas()
    assert found.client_id.is_unique and set(found.platform) == {"AMAZON", "NETFLIX"}
    assert found.return_probability.between(0, 1).all()
    share = found.groupby("platform").returned.transform("mean")
    assert ((found.return_probability - found.returned) ** 2).mean() <= ((share - found.returned) ** 2).mean()


def test_known_clients_and_no_look_ahead(spark, tmp_out):
    # Made-up ratings around the cutoff.
    days = {"NET1": ["2006-09-30", "2006-10-01"], "NET2": ["2006-01-05", "2006-01-05", "2007-01-01"], "NET3": ["2006-10-01"], "NET4": ["2005-08-01", "2006-12-31"], "NET5": ["2005-01-01", "2006-05-01"]}
    ratings = spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, all_days in days.items() for d in all_days], "client_id string, rating_date date")
    found = {r.client_id: r for r in client_return_prediction(ratings, NETFLIX_CUTOFF, tmp_out + "/a").collect()}
    assert {c: (r.earlier_ratings, r.returned) for c, r in found.items()} == {"NET1": (1, True), "NET2": (2, False), "NET4": (1, True), "NET5": (2, False)}
    before = client_return_prediction(ratings.where(F.col("rating_date") < F.lit(NETFLIX_CUTOFF)), NETFLIX_CUTOFF, tmp_out + "/b").collect()
    assert {r.client_id: r.return_probability for r in before} == pytest.approx({c: r.return_probability for c, r in found.items()})
    assert client_return_prediction(ratings.limit(0), NETFLIX_CUTOFF, tmp_out + "/c").collect() == []
