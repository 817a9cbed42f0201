"""The stages in a row, on stored documents."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.stored(after, "test")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= before and len(ids) > 0.5 * len(before), name
        before = ids
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == before
    assert packed.filter("size(ids) != length OR ids IS NULL").count() == 0


@pytest.mark.parametrize("kind", ["odd_docs", "no_docs"])
def test_stages_on_unusual_documents(spark, sf0001, request, kind):
    docs = request.getfixturevalue(kind)
    columns, seen = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert name == "best-fit packing" or docs.columns == columns, name
    assert (docs.count() > 0) == (seen > 0)
