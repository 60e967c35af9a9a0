"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from bondmart.llm import jaccard
from bondmart.llm.components import connected_components
from bondmart.llm.storage import checkpoint_folder, text_hash
from tests.llm.conftest import SCHEMA, edited, prose


def all_pairs(rows: list[tuple], words: int, percent: int) -> dict:
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        n = max(1, len(found) - words + 1)
        sets.append({tuple(found[i : i + words]) for i in range(n)} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], len(sets[i]), least[g]) for i, g in enumerate(group)), key=str)


def near_copies(count: int) -> list[str]:
    """A text with more and fewer edits, so that some copies link only through others."""
    base, draw = prose(5, 150), random.Random(4)
    return [edited(base, draw.sample(range(150), draw.randrange(7))) for _ in range(count)]


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 1024), (5, 80, 1024), (4, 85, 7), (1, 50, 1024)])
def test_groups(spark, odd, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    passage = prose(99, 40)
    texts = near_copies(60) + [f"{prose(i, 60)} {passage} {prose(-i, 9)}" for i in range(200, 230)] + [passage, passage + " x"]
    more = spark.createDataFrame([(1000 + i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    docs = odd.unionByName(more)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = jaccard.near_duplicates(docs, words, percent).collect()
    assert sorted((tuple(r)[:3] for r in found), key=str) == all_pairs(rows, words, percent)
    assert {r.doc_id for r in found if r.kept} == {r.component_id for r in found}


def test_near_copies_that_repeat_an_id(spark):
    base = prose(1, 100)
    other = prose(2, 100)
    texts = [(1, base), (1, other), (2, edited(base, [50])), (3, edited(other, [50])), (None, prose(3, 50)), (None, prose(3, 50))]
    found = jaccard.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False)
    ]


def test_little_is_stored_beside_the_texts(spark):
    """Intermediate tables hold a row for each document, not its n-grams."""
    texts = [prose(i, 400) for i in range(500)]
    folder = Path(checkpoint_folder(spark).removeprefix("file:"))

    def stored() -> int:
        return sum(p.stat().st_size for p in folder.rglob("part-*"))

    before = stored()
    assert jaccard.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).count() == 500
    assert stored() - before < 0.1 * sum(map(len, texts))


def test_common_passages_do_not_chain_unlike_texts(spark, monkeypatch):
    """A group too large for one comparison falls apart, except for texts that may link."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 20)
    passage = prose(1, 50)
    texts = [f"{prose(i, 70)} {passage}" for i in range(100, 160)]
    texts.append(edited(texts[0], [5]))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").withColumn("text_hash", text_hash())
    samples = jaccard.gram_sets(docs, 5, 80)
    groups = connected_components(jaccard.candidate_edges(samples, samples, 80))
    assert groups.groupBy("root").count().where("count > 40").count() == 1
    divided = jaccard.divide_large(docs, samples, groups, 5, 80).join(samples, "node").collect()
    assert sorted(r.doc_id for r in divided) == [0, 60]
    assert len({r.root for r in divided}) == 1


def test_components(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 90)] + [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(90)] + [(7, 7)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n: r for n, r in root.items() if any(n in e and e[0] != e[1] for e in edges)}
    found = connected_components(spark.createDataFrame(edges, "node long, other long"))
    assert sorted(map(tuple, found.collect())) == sorted(linked.items())


def test_no_documents(empty):
    assert jaccard.near_duplicates(empty).count() == 0
