"""Periodic runs equal those that trying every period at every word finds."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from bondmart.llm.periodic_runs import find_fragments, periodic_runs


def runs_by_trying(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, smallest period first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed_by_marking(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def periodic_text(seed: int) -> str:
    """Few different words, with passages repeated inside passages that are repeated."""
    draw = random.Random(seed)
    words: list[str] = []
    for _ in range(draw.randrange(1, 12)):
        unit = [draw.choice("abc") for _ in range(draw.randrange(1, 14))]
        if draw.random() < 0.3:
            unit = unit * 5 + ["x"]
        times = draw.randrange(1, 9)
        words += (unit * times)[: len(unit) * times - draw.randrange(len(unit))]
    return " ".join(words)


TEXTS = [periodic_text(seed) for seed in range(300)] + ["a " * 700, "a b " * 500 + "c", ("a b c d e " * 40 + "z ") * 9, None, "", " \n", "one"]


@pytest.mark.parametrize("tile_words", [1 << 14, 64])
def test_equals_trying_every_period(spark, tile_words):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs(docs, tile_words).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        runs = runs_by_trying(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == collapsed_by_marking(words, runs)


def test_odd_rows(odd, empty):
    found = periodic_runs(odd).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert periodic_runs(empty).collect() == []


def test_one_word_a_million_times_takes_seconds():
    begun = time.monotonic()
    assert find_fragments(np.zeros(1_000_000, dtype=np.int64), 1_000_000).tolist() == [[1, 0, 999_999]]
    nearly = np.tile(np.arange(11), 90_000)
    assert find_fragments(nearly, len(nearly)).tolist() == [[11, 0, len(nearly) - 11]]
    assert time.monotonic() - begun < 30
