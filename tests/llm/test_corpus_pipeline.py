"""The pipeline as a whole: each stage's decision on documents planted among real rows of the test tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import landing_folder

PLANTED = 10**9


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """The folder with the planted documents, and the ids of each kind."""
    source, folder = landing_folder("sf0.01"), str(tmp_path_factory.mktemp("corpus"))
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    labelled = docs.join(labels, "doc_id").where("size(split(text, ' ')) > 300").orderBy("doc_id").collect()
    good = [d for d in labelled if d.quality == 1 and d.toxic == 0][:2]
    toxic = docs.join(labels, "doc_id").where("toxic = 1").orderBy("doc_id").first()
    words = good[1].text.split(" ")
    # Made-up documents: a copy with more white space, a copy with one other word, a toxic text and ones without words.
    texts = [good[0].text.replace(" ", "  "), " ".join([*words[:150], "altered", *words[151:]]), toxic.text, None, " \n"]
    rows = [docs.first().asDict() | {"doc_id": PLANTED + i, "text": text} for i, text in enumerate(texts)]
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, [d.doc_id for d in good]


def test_every_stage_takes_effect(spark, planted, monkeypatch):
    folder, (copied, edited) = planted
    inputs = []

    def recorded(stage):
        def run(spark, docs, folder):
            inputs.append(docs)
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, recorded(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len({tuple(docs.columns) for docs in inputs}) == 1
    everything, mild, good, distinct, last = ([r.doc_id for r in docs.select("doc_id").collect()] for docs in inputs)
    kept = [set(ids) for ids in (everything, mild, good, distinct, last)]
    assert all(later < earlier for earlier, later in zip(kept, kept[1:]))
    assert PLANTED + 2 in kept[0] - kept[1]
    assert {copied, edited, PLANTED, PLANTED + 1} <= kept[2]
    # Of equal texts the one with the most characters stays.
    assert PLANTED in kept[3] and copied not in kept[3]
    assert len({edited, PLANTED + 1} & kept[3]) == 2 and len({edited, PLANTED + 1} & kept[4]) == 1
    assert len(last) == len(kept[4])

    tokens = {}
    for piece in pieces:
        tokens.setdefault(piece.doc_id, []).append((piece.start, piece.length, piece.doc_tokens))
    assert tokens.keys() == kept[4]
    for own in tokens.values():
        ends = [0, *(start + length for start, length, _ in sorted(own))]
        assert [start for start, _, _ in sorted(own)] == ends[:-1] and ends[-1] == own[0][2]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_without_documents(spark, planted, name):
    folder, _ = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert found.collect() == []
    assert name == "packing" or found.columns == docs.columns
