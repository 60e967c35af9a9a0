"""Languages of held-out documents, of made-up languages, and of texts without any."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bondmart.llm.language_codes import codewords, fit_languages, tell_languages
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    told = tell_languages(docs, fit_languages(docs, docs["doc_id"] % 4 != 2))
    judged = told.where("doc_id % 4 = 2").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang))", "min(score)", "max(score)")
    right, low, high = judged.first()
    assert right > 0.99
    assert 0 <= low <= high <= 1


def test_many_languages_one_of_them_common(spark):
    """Thirty made-up languages; one has most documents, others only three."""
    draw = random.Random(0)
    syllables = [[a + b for a in draw.sample("bcdfgklmnprst", 5) for b in draw.sample("aeiouy", 3)] for _ in range(30)]

    def text(language: int, words: int) -> str:
        return " ".join("".join(draw.choices(syllables[language], k=draw.randrange(1, 4))) for _ in range(words))

    rows = [(i, text(i % 30, 200), f"l{i % 30:02}") for i in range(90)]
    rows += [(100 + i, text(7, 100), "l07") for i in range(500)]
    rows += [(1000 + i, text(i % 30, 60), f"l{i % 30:02}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = tell_languages(docs.where("doc_id >= 1000"), fit_languages(docs, docs["doc_id"] < 1000)).collect()
    truth = {i: lang for i, _, lang in rows}
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in told]) > 0.97


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 30, 150])
def test_codewords_differ_in_many_places(languages):
    code = codewords(languages)
    distances = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * 1000
    assert distances.min() >= code.shape[1] / 4
    assert all(len(set(bit)) == 2 for bit in code.T)


def test_odd_rows(spark, odd, empty):
    told = tell_languages(odd, fit_languages(odd, odd["doc_id"] >= 0)).collect()
    assert sorted(str(r["doc_id"]) for r in told) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert {r["lang_pred"] for r in told} <= {"en", "de", "und"}
    assert {r["lang_pred"] for r in told if r["doc_id"] in (36, 37, 38)} == {"und"}
    signs = spark.createDataFrame([(1, "12 ½ ² ... _"), (2, "é")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in tell_languages(signs, fit_languages(odd, odd["doc_id"] >= 0)).collect()] == [True, False]
    nothing = fit_languages(empty, empty["doc_id"] >= 0)
    assert tell_languages(empty, nothing).collect() == []
    assert {r["lang_pred"] for r in tell_languages(odd, nothing).collect()} == {"und"}


def test_only_the_text_tells(odd):
    model = fit_languages(odd, odd["doc_id"] >= 0)
    bare = {str(r) for r in tell_languages(odd.select("doc_id", "text"), model).collect()}
    assert bare == {str(r) for r in tell_languages(odd, model).collect()}
