"""Streamed products are merged into the movies table in place. Products and titles are made up."""

from __future__ import annotations

from pathlib import Path

from reelhouse.streaming.landing_stream import LandingStream

REVIEWS = "product_id string, product_title string, review_date string"


def _stream(spark, root):
    return LandingStream(spark, f"{root}/log", f"{root}/blocks", f"{root}/reviews", f"{root}/out", f"{root}/checkpoint")


def test_merge_replaces_only_touched_partitions(spark, tmp_out):
    stream = _stream(spark, tmp_out)
    assert stream.movies().collect() == []
    first = spark.createDataFrame([(f"B{i}", f"Title {i}", "2015-01-01") for i in range(40)] + [(None, "No Id", "x")], REVIEWS)
    stream._merge_movies(first, 0)
    files = {f for f in Path(tmp_out, "out/movies").glob("bucket=*/*.parquet")}
    second = spark.createDataFrame([("B1", "A Smaller Title", "2015-01-01"), ("B2", "Zzz", "2015-01-02"), ("C1", None, None)], REVIEWS)
    for _ in range(2):  # the second time as after a restart
        stream._merge_movies(second, 1)
        movies = {r.id: (r.name, r.launch_year, r.hosted_at) for r in stream.movies().collect()}
        names = {f"B{i}": f"Title {i}" for i in range(40)} | {"B1": "A Smaller Title", "C1": None}
        assert movies == {i: (name, None, "AMAZON") for i, name in names.items()}
    kept = files & set(Path(tmp_out, "out/movies").glob("bucket=*/*.parquet"))
    assert len(files) - 3 <= len(kept) < len(files)


def test_dates_are_inserted_once(spark, tmp_out):
    stream = _stream(spark, tmp_out)
    for batch, days in enumerate((["2015-01-01", "2015-01-01", "bad", None], ["2015-01-01", "2015-01-02"])):
        stream._add_dates(spark.createDataFrame([("B", "T", d) for d in days], REVIEWS), batch)
    assert sorted(str(r.date) for r in stream.dates().collect()) == ["2015-01-01", "2015-01-02"]
