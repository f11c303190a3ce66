"""Physical plan shape of the main analyses: pruned scans, JVM-only star path, bounded windows."""

from __future__ import annotations

import re

import pytest

from reelhouse import jobs
from tests.conftest import landing_folder

ANALYSES = ["most_rated_titles", "platform_rating_gap", "client_activity_span", "title_running_totals", "block_rating_fact"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_groups(line: str) -> list[str]:
    """Top-level bracket groups of a Window node: expressions, [partition keys], order."""
    text = line[line.index("Window [") + len("Window ") :]
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def test_window_groups_tell_partitioned_from_global(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = spark.range(10).withColumn("k", F.col("id") % 2)
    partitioned = _plan(base.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id"))))
    global_ = _plan(base.withColumn("r", F.row_number().over(Window.orderBy("id"))))
    lines = [[ln for ln in p.splitlines() if "Window [" in ln][0] for p in (partitioned, global_)]
    assert len(window_groups(lines[0])) == 3 and window_groups(lines[0])[1]
    assert len(window_groups(lines[1])) == 2


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, landing_folder("sf0.01")))
    # The star schema is derived with built-in expressions only.
    assert "EvalPython" not in plan
    # No window runs over all rows in one partition: each has partition keys.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    for line in windows:
        groups = window_groups(line)
        assert len(groups) == 3 and groups[1].strip(), line
    if name in ("block_rating_fact", "most_rated_titles"):
        assert windows
    # Review scans never read the long review text.
    for line in plan.splitlines():
        if "video_reviews" in line and "ReadSchema" in line:
            assert "review_body" not in line


def test_block_scan_reads_only_line_columns(spark):
    plan = jobs.block_rating_fact(spark, landing_folder("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"file_name", "line_no", "line"} for s in schemas)
