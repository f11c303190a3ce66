"""The append load on small made-up raw files: repeats, refused files and a stop between two tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelhouse.streaming.append_load import AppendLoad
from reelhouse.streaming.landing_stream import LOG_SCHEMA

HEADER = "review_id\tmarketplace\tcustomer_id\tproduct_id\tproduct_parent\tproduct_title\tproduct_category\tstar_rating\thelpful_votes\ttotal_votes\tvine\tverified_purchase\treview_headline\treview_body\treview_date"
LONG = "B" * 101


def review(customer, product, title, stars, day):
    return f"R\tUS\t{customer}\t{product}\t1\t{title}\tVideo\t{stars}\t0\t0\tN\tN\th\tb\t{day}"


@pytest.fixture
def landed(tmp_path):
    files = {
        "combined_data_1.txt": ["1:", "7,4,2004-01-01", "7,4,2004-01-01", "8,x,2004-01-02", ",3,2004-01-09"],
        "reviews_a.tsv": [HEADER, review(7, "BZ1", "One", 5, "2004-01-02"), review(8, "BZ2", "Two", 4, "2004-02-03")],
        "reviews_b.tsv": [HEADER, review(7, "BZ2", "Also two", 5, "2004-03-01"), review("", "BZ3", "Three", 1, "2004-02-03")],
        "reviews_long.tsv": [HEADER, review(9, LONG, "Too long", 5, "2005-01-01"), review(9, "BZ9", "Nine", 5, "2005-01-01")],
        "reviews_empty.tsv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return tmp_path


DELIVERIES = ["combined_data_1.txt", "reviews_a.tsv", "reviews_long.tsv", "combined_data_1.txt", "reviews_b.tsv", "reviews_empty.tsv", "reviews_long.tsv", "reviews_a.tsv"]
WANTED = [
    ("loaded", 4, 3, 3, 0),
    ("loaded", 2, 2, 1, 2),
    ("refused", 2, 0, 0, 0),
    ("repeat", 4, 0, 0, 0),
    ("loaded", 2, 1, 1, 1),
    ("loaded", 0, 0, 0, 0),
    ("refused", 2, 0, 0, 0),
    ("repeat", 2, 0, 0, 0),
]


def log_rows(spark, names, first=0):
    rows = [(n, "ratings" if n.endswith("txt") else "reviews", dt.datetime(2007, 1, 1 + first + i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows + rows[:1], LOG_SCHEMA)


def load(spark, landed, **settings):
    os.makedirs(landed / "log", exist_ok=True)
    return AppendLoad(spark, str(landed / "log"), str(landed), str(landed), str(landed / "star"), str(landed / "checkpoint"), **settings)


def outcome(job):
    rows = job.tables.ledger().orderBy("landed_at", "file_name").collect()
    assert [r.file_name for r in rows] == DELIVERIES
    counts = [job.spark.table(f"{job.database}.{t}").count() for t in ("ratings", "dates", "movies")]
    assert counts == [sum(r[c] for r in rows) for c in ("ratings_added", "dates_added", "movies_added")]
    return [(r.status, r.source_rows, r.ratings_added, r.dates_added, r.movies_added) for r in rows]


def test_each_file_is_appended_once_or_refused(spark, landed):
    job = load(spark, landed)
    for i, name in enumerate(DELIVERIES):
        log_rows(spark, [name], i).coalesce(1).write.mode("append").parquet(str(landed / "log"))
        if i in (2, 7):
            load(spark, landed, max_files_per_trigger=2).run()
    assert outcome(job) == WANTED
    movies = {r.id: r.name for r in spark.table(f"{job.database}.movies").collect()}
    assert movies == {"BZ1": "One", "BZ2": "Two", "BZ3": "Three"}


def test_a_stopped_batch_shows_nowhere_and_is_done_again(spark, landed, monkeypatch):
    job = load(spark, landed)
    job.load_batch(log_rows(spark, DELIVERIES[:3]), 0)
    write = type(job.tables).write

    def stop_at_movies(tables, name, rows, batch_id):
        if name == "movies":
            raise RuntimeError("executor lost")
        return write(tables, name, rows, batch_id)

    monkeypatch.setattr(type(job.tables), "write", stop_at_movies)
    with pytest.raises(RuntimeError):
        job.load_batch(log_rows(spark, DELIVERIES[3:], 3), 1)
    monkeypatch.undo()
    counts = lambda: [spark.table(f"{job.database}.{t}").count() for t in ("ratings", "dates", "movies")]
    assert counts() == [5, 4, 2]
    again = load(spark, landed)
    again.load_batch(log_rows(spark, DELIVERIES[3:], 3), 1)
    assert outcome(again) == WANTED
    # The stream may hand over a batch again after it was committed.
    again.load_batch(log_rows(spark, DELIVERIES[3:], 3), 1)
    assert outcome(again) == WANTED


def stored_clients(job):
    """Client ids in all Parquet files of the ratings table, shown or not."""
    return {r.client_id for r in job.tables.stored("ratings").select("client_id").distinct().collect()}


@pytest.mark.parametrize("stop_at", [None, "requests", "ratings", "forgotten", "replaced", "emptied", "erasures"])
def test_forgotten_clients_leave_every_file_and_stay_out(spark, landed, monkeypatch, stop_at):
    job = load(spark, landed)
    for batch, names in enumerate((DELIVERIES[:1], DELIVERIES[1:2])):
        job.load_batch(log_rows(spark, names, batch), batch)
    # Rows that a stopped load left behind: no reader sees them, yet they hold a client.
    job.tables.write("ratings", job.tables.stored("ratings").where("batch_id = 1").drop("batch_id"), 2)
    clients = spark.createDataFrame([("NET7",), ("AMA7",), ("AMA7",), ("AMA99",), (None,)], "client_id string")
    asked = dt.datetime(2007, 1, 3)
    if stop_at:
        write = type(job.tables).write

        def stop(tables, name, rows, batch_id):
            if batch_id < -1 and name == stop_at or stop_at == "emptied" and name == "ratings" and batch_id >= 0:
                raise RuntimeError("executor lost")
            return write(tables, name, rows, batch_id)

        monkeypatch.setattr(type(job.tables), "write", stop)
        with pytest.raises(RuntimeError):
            job.forget(clients, asked)
        monkeypatch.undo()
    job = load(spark, landed)
    found = lambda rows: {(r.client_id, r.erased, r.blocked) for r in rows.collect()}
    for _ in range(2):
        assert found(job.forget(clients, asked)) == {("NET7", 2, 0), ("AMA7", 1, 0)}
    assert stored_clients(job) == {"NET8", "AMA8"}
    assert spark.table(f"{job.database}.ratings").count() == 2

    job.load_batch(log_rows(spark, DELIVERIES[3:], 3), 2)
    assert found(job.forget(clients, asked)) == {("NET7", 2, 0), ("AMA7", 1, 1)}
    assert stored_clients(job) == {"NET8", "AMA8"}
    assert found(job.forget(spark.createDataFrame([("AMA8",)], "client_id string"), asked)) == {("NET7", 2, 0), ("AMA7", 1, 1), ("AMA8", 1, 0)}
    assert [tuple(r) for r in spark.table(f"{job.database}.ratings").collect()] == [(dt.date(2004, 1, 2), "NET8", "1", None)]
    assert spark.table(f"{job.database}.movies").count() == 3


def test_files_of_earlier_runs_are_named_and_not_touched(spark, landed, monkeypatch):
    job = load(spark, landed)
    job.load_batch(log_rows(spark, DELIVERIES[:1]), 0)
    monkeypatch.setattr("reelhouse.streaming.committed._written_here", set())
    clients = spark.createDataFrame([("NET7",)], "client_id string")
    assert [tuple(r) for r in job.forget(clients, dt.datetime(2007, 1, 3)).collect()] == [("NET7", 2, 0)]
    assert job.folders_to_delete() == [f"{landed}/star/ratings/batch_id=0"]
    assert stored_clients(job) == {"NET7", "NET8"}
    assert {r.client_id for r in spark.table(f"{job.database}.ratings").collect()} == {"NET8"}
    job.tables.empty("ratings", 0)
    assert job.folders_to_delete() == [] and job.tables.is_written("erasures", -2)
