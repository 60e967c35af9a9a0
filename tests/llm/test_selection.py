"""Rows are selected by key without a shuffle and without loss."""

from __future__ import annotations

from bondmart.llm.selection import likely_rows, rows_with_ids


def test_all_wanted_rows_and_few_others(spark):
    rows = spark.range(4000).selectExpr("id AS number", "'text' AS text")
    wanted = rows.where("number % 10 = 7").select("number")
    found = {row.number for row in likely_rows(rows, wanted, "number").collect()}
    assert found >= set(range(7, 4000, 10)) and len(found) < 1200
    assert likely_rows(rows, wanted.where("false"), "number").count() == 0


def test_exactly_the_rows_with_ids(spark):
    docs = spark.createDataFrame([(None if i % 50 == 0 else i // 2, str(i)) for i in range(4000)], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(3, 1900, 7), 3, None, 99999]], "doc_id long")
    found = rows_with_ids(docs, ids)
    assert sorted(found.collect()) == sorted(docs.join(ids.distinct(), "doc_id", "left_semi").collect())
    assert rows_with_ids(docs, ids.where("false")).count() == 0
