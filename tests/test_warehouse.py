"""Publishing, staging, loading and the raw readers."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs
from reelhouse.model import TABLE_SCHEMAS, Star
from reelhouse.plans import warehouse
from reelhouse.sources.review_tsv import read_review_tsv
from reelhouse.sources.title_csv import read_title_csv
from tests.compare import assert_same_rows
from tests.conftest import landing_folder


def test_publish_round_trip_and_repeat(spark, tmp_out):
    star = jobs._integrated(spark, landing_folder("odd"))
    first = {r.table_name: r.row_count for r in warehouse.publish_star_tables(spark, star, tmp_out).collect()}
    again = {r.table_name: r.row_count for r in warehouse.publish_star_tables(spark, star, tmp_out).collect()}
    assert first == again
    for table in ("movies", "dates", "ratings"):
        back = spark.read.parquet(os.path.join(tmp_out, table)).collect()
        assert_same_rows(back, getattr(star, table).collect(), table)
        assert first[table] == len(back)
    files = warehouse.register_stage_tables(spark, tmp_out, database="stage_test").collect()
    totals = {}
    for r in files:
        totals[r.stage_name] = totals.get(r.stage_name, 0) + r.row_count
    assert totals == {f"stg_{t}": n for t, n in first.items()}
    # Defining the stages again changes nothing.
    assert len(warehouse.register_stage_tables(spark, tmp_out, database="stage_test").collect()) == len(files)


def test_refused_load_keeps_earlier_table(spark, tmp_out):
    star = jobs._integrated(spark, landing_folder("odd"))
    warehouse.create_tables(spark, tmp_out, "refusal_test")
    loaded = warehouse.load_table(spark, "movies", star.movies, "refusal_test").count()
    bad = star.movies.limit(3).selectExpr("id", "cast(null as string) as name", "launch_year", "hosted_at")
    with pytest.raises(warehouse.LoadRefused):
        warehouse.load_table(spark, "movies", star.movies.unionByName(bad), "refusal_test")
    assert warehouse.warehouse_table(spark, "movies", "refusal_test").count() == loaded
    # A 300-character title is cut to 254 on load.
    long_name = star.movies.limit(1).selectExpr("'X' || id as id", "repeat('a', 300) as name", "launch_year", "hosted_at")
    reloaded = warehouse.load_table(spark, "movies", star.movies.unionByName(long_name), "refusal_test")
    assert reloaded.selectExpr("max(length(name))").first()[0] == 254


def test_review_exports_read_by_header(spark, tmp_path):
    # Made-up exports: two column orders, an unbalanced quote, empty fields, a header-only file.
    (tmp_path / "a.tsv").write_text(
        "customer_id\tproduct_id\tproduct_title\tstar_rating\treview_date\textra\n"
        '7\tB1\t"Open Quote\t5\t2015-08-30\tz\n'
        "\tB2\tNo Customer\t4.5\t\tz\n"
    )
    (tmp_path / "b.tsv").write_text(
        "review_date\tstar_rating\tproduct_title\tproduct_id\tcustomer_id\n2014-01-02\t3\tHarbor, Lights\tB3\t9\n"
    )
    (tmp_path / "c.tsv").write_text("review_date\tstar_rating\tproduct_title\tproduct_id\tcustomer_id\n")
    (tmp_path / "skip.txt").write_text("not\ta\treview\n")
    got = read_review_tsv(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [
            ("7", "B1", '"Open Quote', 5, "2015-08-30"),
            (None, "B2", "No Customer", None, None),
            ("9", "B3", "Harbor, Lights", 3, "2014-01-02"),
        ],
        key=str,
    )


def test_title_csv_keeps_commas(spark, tmp_path):
    # Made-up catalog lines: commas and quotes in titles, a NULL year, a tab.
    (tmp_path / "movie_titles.csv").write_text(
        '1,2003,Salt, Smoke and Rain\n2,NULL,"Quoted" Title\n3,1999,  Spaced\tTitle\n', encoding="utf-8"
    )
    got = sorted(tuple(r) for r in read_title_csv(spark, str(tmp_path / "movie_titles.csv")).collect())
    assert got == [("1", 2003, "Salt, Smoke and Rain"), ("2", None, '"Quoted" Title'), ("3", 1999, "  Spaced\tTitle")]


def test_append_load_takes_each_staged_file_once(spark, tmp_out):
    star = jobs._integrated(spark, landing_folder("odd"))
    stage, target, checkpoint = (os.path.join(tmp_out, p) for p in ("stage", "target", "checkpoint"))
    star.dates.write.parquet(stage)
    first = warehouse.append_staged_files(spark, "dates", stage, target, checkpoint).count()
    again = warehouse.append_staged_files(spark, "dates", stage, target, checkpoint).count()
    assert first == again == star.dates.count()
    star.dates.limit(5).write.mode("append").parquet(stage)
    third = warehouse.append_staged_files(spark, "dates", stage, target, checkpoint).count()
    assert third == first + 5


def test_a_published_table_without_rows_has_its_file_listed(spark, tmp_out):
    none = Star(**{t: spark.createDataFrame([], schema) for t, schema in TABLE_SCHEMAS.items()})
    warehouse.publish_star_tables(spark, none, tmp_out)
    files = warehouse.register_stage_tables(spark, tmp_out, database="stage_empty").collect()
    assert {(r.stage_name, r.row_count) for r in files} == {("stg_movies", 0), ("stg_dates", 0), ("stg_ratings", 0)}
