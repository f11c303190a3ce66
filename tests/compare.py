"""Compare Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from reelhouse.sources.landing import LANDING_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_rows, ref_rows, label: str = "") -> None:
    got = normalise(spark_rows)
    want = normalise(ref_rows)
    assert len(got) == len(want), f"{label}: {len(got)} rows, reference has {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"{label}: row width differs: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), f"{label}: row {i}: {a} != {b}"
            else:
                assert x == y, f"{label}: row {i}: {a} != {b}"
