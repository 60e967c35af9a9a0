"""Targets equal a step-by-step sharing, and what is taken comes near them."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from bondmart.llm.mixing import mix_sources
from tests.llm.conftest import SCHEMA, prose


def shared_out(sizes: dict) -> dict:
    """Share by weight, cap, and share what is left among the others until no one is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in above}


def check(rows, documents):
    sizes = defaultdict(int)
    for text, source in documents:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken = shared_out(sizes), defaultdict(int)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
    return targets, taken


def test_odd_rows(odd):
    rows = mix_sources(odd).collect()
    assert len(rows) == odd.count()
    check(rows, [(r.text, r.source) for r in odd.collect()])
    assert sorted(rows, key=str) == sorted(mix_sources(odd.repartition(7)).collect(), key=str)


def test_near_targets(spark):
    sources = ["a"] * 900 + ["b"] * 300 + ["c"] * 100 + ["d"] * 2000
    data = [(i, prose(i, 5 + i * i % 190), None, s, None, None) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(data, SCHEMA)
    targets, taken = check(mix_sources(docs).collect(), [(d[1], d[3]) for d in data])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.002)


def test_no_documents(empty):
    assert mix_sources(empty).count() == 0


def test_long_ids_beside_a_null_one(spark):
    ids = [2**60 + i for i in range(40)] + [None, 0]
    docs = spark.createDataFrame([(i, prose(n, 30), None, "a", None, None) for n, i in enumerate(ids)], SCHEMA)
    assert {r.doc_id for r in mix_sources(docs).collect()} == set(ids)
