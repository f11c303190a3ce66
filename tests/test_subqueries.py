"""NOT IN keeps SQL's NULL rules for every shape of right side."""

from __future__ import annotations

import pytest

from reelhouse.operators.subqueries import not_in

LEFT = [("a",), ("b",), (None,)]


@pytest.mark.parametrize(
    "right,expected",
    [
        ([], ["a", "b", None]),  # empty right: every left value qualifies, NULL included
        ([("a",)], ["b"]),  # NULL-free right: plain difference, NULL left dropped
        ([(None,)], []),  # only NULL on the right: nothing qualifies
        ([("a",), (None,)], []),  # any NULL on the right empties the result
    ],
)
def test_not_in_null_rules(spark, right, expected):
    left = spark.createDataFrame(LEFT, "name string")
    other = spark.createDataFrame(right, "name string")
    got = sorted((r.name for r in not_in(left, "name", other, "name").collect()), key=str)
    assert got == sorted(expected, key=str)
    left.createOrReplaceTempView("l")
    other.createOrReplaceTempView("r")
    sql = sorted((r.name for r in left.sparkSession.sql("SELECT name FROM l WHERE name NOT IN (SELECT name FROM r)").collect()), key=str)
    assert got == sql
