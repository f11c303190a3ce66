"""Every job on tables without rows, and on tables with further columns named like those that operators use inside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import jobs
from tests.compare import assert_same_rows
from tests.conftest import landing_folder

TABLES = ("documents", "labels", "pages", "embeddings", "benchmark")
JOBS = [
    jobs.token_round_trip,
    jobs.packed_sequences,
    jobs.duplicate_texts,
    jobs.near_duplicate_groups,
    jobs.document_toxicity,
    jobs.document_quality,
    jobs.page_verdicts,
    jobs.closest_vectors,
    jobs.archived_pages,
    jobs.page_texts,
    jobs.benchmark_like_sample,
]
NAMES = "id row key node value place part block cell group rank score kept host path rule label features words tokens size count length start first rows".split()


def copied(spark, folder, change):
    for name in TABLES:
        change(spark.read.parquet(f"{landing_folder('odd')}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return copied(spark, str(tmp_path_factory.mktemp("empty")), lambda rows: rows.limit(0))


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    return copied(spark, str(tmp_path_factory.mktemp("crowded")), lambda rows: rows.withColumns({name: F.lit("x") for name in NAMES}))


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_tables_without_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_further_columns_change_nothing(spark, crowded, job):
    plain = job(spark, landing_folder("odd"))
    found = job(spark, crowded)
    assert found.columns == plain.columns
    # Which sequence a piece lies in may differ from run to run.
    settled = [c for c in plain.columns if job is not jobs.packed_sequences or c in ("doc_id", "doc_tokens")]
    assert_same_rows(found.select(settled).distinct().collect(), plain.select(settled).distinct().collect(), job.__name__)
