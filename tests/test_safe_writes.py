"""Loads under several roots, republished stages, reloads of fewer days, old files, long chains of titles."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelhouse import jobs
from reelhouse.model import AMAZON
from reelhouse.operators.components import component_members
from reelhouse.plans import analytics, warehouse
from tests.conftest import landing_folder

RATINGS = "rating_date date, client_id string, movie_id string, rating double"


def ratings(spark, *days):
    # Made-up ratings, one per day.
    return spark.createDataFrame([(dt.date(2005, 1, d), "NET1", "m1", 4.0) for d in days], RATINGS)


def test_reload_of_fewer_days_replaces_all(spark, tmp_out):
    warehouse.create_tables(spark, tmp_out, "fewer_days")
    columns = warehouse.warehouse_table(spark, "ratings", "fewer_days").columns
    rows = ratings(spark, 1, 2, 3)
    assert sorted(columns) == sorted(rows.columns)
    warehouse.load_table(spark, "ratings", rows, "fewer_days")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        left = warehouse.load_table(spark, "ratings", ratings(spark, 2), "fewer_days").collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.rating_date.day for r in left] == [2]


def test_each_root_has_its_own_tables(spark, tmp_path):
    folder = landing_folder("odd")
    first = jobs.load_movies(spark, folder, str(tmp_path / "a")).count()
    assert jobs.load_movies(spark, folder, str(tmp_path / "b")).count() == first > 0
    assert os.listdir(tmp_path / "a" / "movies") and os.listdir(tmp_path / "b" / "movies")
    warehouse.create_tables(spark, str(tmp_path / "c"), "one_root")
    with pytest.raises(warehouse.LoadRefused):
        warehouse.create_tables(spark, str(tmp_path / "d"), "one_root")


def test_stages_follow_a_new_publication(spark, tmp_out):
    folder = landing_folder("sf0.001")
    first = {(r.stage_name, r.row_count) for r in jobs.register_stage_tables(spark, folder, tmp_out).collect()}
    assert {(r.stage_name, r.row_count) for r in jobs.register_stage_tables(spark, folder, tmp_out).collect()} == first


def test_old_stage_files_are_loaded(spark, tmp_path):
    stage, target, log = (str(tmp_path / n) for n in ("stage", "target", "log"))
    for day, age in ((1, 0), (2, 30)):
        ratings(spark, day).coalesce(1).write.mode("append").parquet(stage)
        for name in os.listdir(stage):
            if age and name not in seen:
                old = os.path.getmtime(f"{stage}/{name}") - age * 86400
                os.utime(f"{stage}/{name}", (old, old))
        seen = set(os.listdir(stage))
        loaded = warehouse.append_staged_files(spark, "ratings", stage, target, log)
    assert loaded.count() == 2


def test_long_chains_are_one_component(spark):
    links = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    found = component_members(links).collect()
    assert sorted(r.node for r in found) == list(range(501))
    assert {r.component for r in found} == {0}
    assert component_members(links.where("a < 0")).count() == 0


def test_top_raters_read_only_their_feed(spark):
    top = jobs.top_amazon_raters(spark, landing_folder("sf0.001"))
    assert "block_lines" not in top._jdf.queryExecution().toString()
    everyone = jobs._star(spark, landing_folder("sf0.001")).ratings
    assert top.collect() == analytics.top_raters(everyone, AMAZON).collect()
