"""Packing is an exact round trip: every token lies in one piece, sequences have no gaps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from bondmart.llm.packing import pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_rebuild_every_document(odd):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    wanted = defaultdict(list)
    for row in odd.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        wanted[row.doc_id].append(ids)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(odd, FOLDER).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        pieces[p.doc_id].append((p.doc_tokens, p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length, p.tier, p.step_group))
    for doc_id, documents in wanted.items():
        found = sorted(pieces[doc_id])
        if len(documents) == 1:
            assert [i for _, _, ids in found for i in ids] == documents[0]
        assert sum(len(ids) for _, _, ids in found) == sum(map(len, documents))
    padded = 0
    for parts in sequences.values():
        end = 0
        for offset, length, _, _ in sorted(parts):
            assert offset == end
            end += length
        assert len({(tier, group) for _, _, tier, group in parts}) == 1
        assert end <= parts[0][2]
        padded += end < parts[0][2]
    assert padded <= odd.rdd.getNumPartitions()


def test_marks_and_endless_blanks(spark):
    """The end-of-text mark is one token, and no run of blanks stops the job."""
    texts = ["a<|endoftext|>b c", "<|endoftext|><|endoftext|>", "x" + " " * 1_600_000 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), defaultdict(list)
    for p in pack_documents(docs, FOLDER).orderBy("doc_id", "start").collect():
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_no_documents(empty):
    assert pack_documents(empty, FOLDER).count() == 0
