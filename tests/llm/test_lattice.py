"""Scores against a count of all words and a list of all spellings."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bondmart.llm import lattice

FOLDER = os.environ["TOKENIZER_DIR"]


def spellings(text: str, pieces: dict[str, float]) -> float:
    if not text:
        return 1.0
    return sum(
        math.exp(pieces[text[:n]]) * spellings(text[n:], pieces) for n in range(1, len(text) + 1) if text[:n] in pieces
    )


def test_all_spellings_are_summed():
    pieces = {"▁": -2.0, "▁a": -1.5, "a": -1.0, "b": -3.0, "ab": -2.5, "ba": -2.0, "bab": -4.0}
    for word in ("a", "ab", "abab", "babbab"):
        found = lattice.word_spelling(word, pieces)
        assert math.exp(found) == pytest.approx(spellings("▁" + word, pieces))


@pytest.mark.parametrize("frequent", [1, 50, 10**6])
def test_scores(odd, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT", frequent)
    rows = odd.select("doc_id", "text").collect()
    counts, texts = Counter(), 0
    for row in rows:
        if row.doc_id is not None and row.doc_id % 5:
            counts.update(lattice.split_words(row.text))
            texts += 1
    tokens, distinct = sum(counts.values()) + texts, len(counts) + 1
    wanted = Counter()
    for row in rows:
        found = [*lattice.split_words(row.text), None]
        times = [texts if word is None else counts[word] for word in found]
        base = sum(math.log10((c + 1) / (tokens + distinct + 1)) for c in times)
        wanted[(row.doc_id, len(found), sum(c > 0 for c in times), tokens, round(base, 4))] += 1
    scored = lattice.score_texts(odd, FOLDER, F.col("doc_id") % 5 != 0).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == wanted
    assert all(-math.inf < r.score < 0 for r in scored)


def test_without_training_texts(odd, empty):
    assert lattice.score_texts(odd, FOLDER, F.lit(False)).where("score < 0").count() == odd.count()
    assert lattice.score_texts(empty, FOLDER, F.lit(True)).count() == 0
