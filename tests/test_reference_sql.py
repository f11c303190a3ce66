"""Every job that has a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from reelhouse import jobs
from reelhouse.plans.reference import available, reference_sql
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import landing_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, folder, name):
    path = landing_folder(folder)
    job = getattr(jobs, name)
    got = job(spark, path).collect()
    want = duckdb_over(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want, f"{name}@{folder}")
