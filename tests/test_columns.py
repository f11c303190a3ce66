"""Parsing expressions: strict days, plain decimals, line endings, prefixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions.columns import calendar_day, plain_decimal, platform_of, prefixed, strip_line_end


def test_calendar_day(spark):
    values = ["2004-02-29", "2005-02-30", "2013-02-29", "06/01/2004", "20050607", "", None, "2005-6-7", " 2005-06-07"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(calendar_day("s").alias("d")).collect()]
    assert got == [dt.date(2004, 2, 29)] + [None] * 8


def test_plain_decimal(spark):
    values = ["5", "4.5", "0", "6", "-1", "+2", "x", "five", "NaN", "", None, "1e3", "4."]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(plain_decimal("s").alias("v")).collect()]
    assert got == [5.0, 4.5, 0.0, 6.0, -1.0, 2.0, None, None, None, None, None, None, 4.0]


def test_line_end_prefix_and_platform(spark):
    df = spark.createDataFrame([("12,3\r", "12"), ("7:", None)], "line string, c string")
    row = df.select(
        strip_line_end("line").alias("t"), prefixed("NET", "c").alias("p"), platform_of(F.lit("AMA1")).alias("pl")
    ).collect()
    assert [(r.t, r.p, r.pl) for r in row] == [("12,3", "NET12", "AMAZON"), ("7:", None, "AMAZON")]


def test_only_whole_written_days_are_read(spark):
    texts = ["2005-02-28", "2005-02-30", "0000-01-01", "0001-01-01", "2005-02-28\n", " 2005-02-28", "2005-2-8", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    days = [r.day for r in rows.select("i", calendar_day("t").cast("string").alias("day")).orderBy("i").collect()]
    assert days == ["2005-02-28", None, None, "0001-01-01"] + [None] * 5
