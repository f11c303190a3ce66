"""Corrected deliveries on small made-up rows, against a table that is rebuilt after every delivery."""

from __future__ import annotations

import datetime as dt

from reelhouse.streaming.corrections import RATINGS_SCHEMA, CorrectionLoad
from reelhouse.streaming.landing_stream import LOG_SCHEMA

DAY = lambda n: dt.date(2004, 1, n)
CONTENT = [
    ("a", [(DAY(9), "NET1", "1", 1.0), (DAY(9), "NET1", "1", 1.0)]),
    ("b", [(DAY(3), "NET2", "1", None)]),
    ("a", [(DAY(5), "NET1", "1", 4.0), (DAY(2), "NET3", "2", 4.5), (DAY(2), "NET3", "2", 4.5)]),
    ("b", []),
    ("a", []),
    ("c", [(DAY(1), "AMA1", "B", 2.0)]),
    ("a", [(DAY(4), "NET1", "1", 5.0)]),
]


def test_figures_equal_a_fresh_table_after_every_delivery(spark, tmp_path):
    landed = lambda i: dt.datetime(2007, 1, 1 + i)
    rows = [(name, landed(i), *row) for i, (name, content) in enumerate(CONTENT) for row in content]

    def rows_of(deliveries):
        wanted = {(d.file_name, d.landed_at) for d in deliveries}
        return spark.createDataFrame([r for r in rows if r[:2] in wanted], RATINGS_SCHEMA)

    start = lambda: CorrectionLoad(spark, "", rows_of, str(tmp_path / "star"), "")
    log = spark.createDataFrame([(name, "ratings", landed(i)) for i, (name, _) in enumerate(CONTENT)] * 2, LOG_SCHEMA)
    table, wanted = {}, []
    for i, (name, content) in enumerate(CONTENT):
        removed, table[name] = len(table.get(name, [])), content
        now = [r for kept in table.values() for r in kept]
        rated = [r[3] for r in now if r[3] is not None]
        wanted.append((name, landed(i), removed, len(content), len(now), sum(rated) / len(rated) if rated else None, max((r[0] for r in now), default=None)))
    for batch, (low, high) in enumerate(((0, 2), (2, 5), (4, 5), (0, 7))):
        job = start()
        for _ in range(2):
            job.load_batch(log.where(f"landed_at between '{landed(low)}' and '{landed(high - 1)}'"), batch)
        found = [tuple(r) for r in job.figures().orderBy("landed_at").collect()]
        assert found == wanted[: len(found)] and len(found) == max(high, 5 if batch == 2 else 0)
        assert spark.table(f"{job.database}.ratings").count() == found[-1][4]
    now = [r for kept in table.values() for r in kept]
    assert sorted(map(str, map(tuple, spark.table(f"{job.database}.ratings").collect()))) == sorted(map(str, now))
