"""Pipeline stages that choose documents keep one of each group, repeated rows included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import edited, prose


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates])
def test_one_of_each_group_stays(spark, stage):
    base = prose(1, 200)
    rows = [(1, base, "x"), (1, base, "x"), (1, prose(2, 50), "x"), (5, base, "x"), (None, prose(3, 50), None), (None, prose(3, 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stays = 5 if stage is corpus_pipeline.drop_copies else 1
    kept = stage(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(stays, base), (1, prose(2, 50)), (None, prose(3, 50))}
    assert len(kept) == 3


def test_near_copies_go(spark):
    base = prose(1, 200)
    docs = spark.createDataFrame([(4, edited(base, [9])), (2, base), (3, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_stages_keep_long_ids_and_all_columns(spark):
    """Columns may have any name; one null id changes no other."""
    ids = [2**60 + i for i in range(6)] + [None]
    rows = [(i, prose(n, 60), "a", "mongo-1", n, None) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _hash int, copies string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        kept = stage(spark, docs, "")
        assert kept.schema == docs.schema
        assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect())), stage
        assert stage(spark, docs.limit(0), "").collect() == []
