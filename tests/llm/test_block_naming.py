"""Copies equal those of a grouping by text, whatever the block size or digest."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bondmart.llm.block_naming import find_copies, name_texts


def test_groups_equal_texts(odd):
    groups = defaultdict(set)
    for row in odd.collect():
        groups[row.text or ""].add(row.doc_id)
    wanted = set()
    for members in groups.values():
        stays = max((i for i in members if i is not None), default=None)
        wanted |= {(i, stays, len(members), i == stays) for i in members}
    found = find_copies(odd).collect()
    assert len(found) == sum(map(len, groups.values()))
    assert {tuple(r)[:4] for r in found} == wanted


@pytest.mark.parametrize("size", [1, 3, 64])
@pytest.mark.parametrize("digest", [F.xxhash64, F.length])
def test_names_are_free_of_collisions(spark, size, digest):
    texts = ["", "a", "b", "ab", "ba", "abab", "abba", "abab", "abcabcabc", "abcabcabd", "abcabcabc", "xbcabcabc", "ba", "é", "è", "éa"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    names = {r.row: (r.blocks, r.name) for r in name_texts(rows, size, digest).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (names[i] == names[j]) == (a == b)


def test_no_documents(empty):
    assert find_copies(empty).count() == 0
