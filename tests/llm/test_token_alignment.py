"""Alignments equal those worked out byte by byte from the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bondmart.llm import token_alignment
from bondmart.llm.byte_tokens import ByteTokens
from bondmart.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def visible_bytes() -> dict[str, int]:
    """The characters that a byte-level vocabulary writes bytes as: printable ones as they are."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def aligned_by_bytes(texts: list[str | None], folder: str) -> list[tuple]:
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = visible_bytes()

    def piece_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        spelled = f" {text}".encode() if text else b""
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        parts = [[bytes(visible[c] for c in first.id_to_token(i)) for i in ids[0]], [piece_bytes(i) for i in ids[1]]]
        if any(b"".join(p) != spelled for p in parts):
            ids, parts = [[], []], [[], []]
        owner = [[i for i, part in enumerate(p) for _ in part] for p in parts]
        links = sorted(set(zip(*owner, strict=True)))
        groups, a, b = [], [], []
        for place, (i, j) in enumerate(zip(*owner, strict=True)):
            a += [i] * (i not in a)
            b += [j] * (j not in b)
            if place + 1 == len(owner[0]) or (owner[0][place + 1] != i and owner[1][place + 1] != j):
                groups.append(",".join(str(ids[0][k]) for k in a) + "|" + ",".join(str(ids[1][k]) for k in b))
                a, b = [], []
        pairs = [(ids[0][i], ids[1][j]) for i, j in links]
        counts.update(pairs)
        found.append((len(ids[0]), len(ids[1]), groups, pairs))
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    return [
        (n_a, n_b, len(groups), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, pairs in found
    ]


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    parts = ["the", "Ünïcode", "中文字", "\U0001f600", "don't", "1234567", "x=y", "<s>", "<|endoftext|>", "<0x41>", "zażółć", "naïveté", "\x00\x1f"]
    gaps = [" ", " ", " ", "  ", "\n", " \n", "\t", "\n ", " ", ""]
    made = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(1, 40))) for _ in range(150)]
    plain = [" ".join(draw.choices(parts, k=30)) for _ in range(50)]
    return made + plain + [None, "", " ", "\n", "a▁b", "▁", "ends with a space ", " begins with one", "é" * 3000]


@pytest.mark.parametrize("frequent", [1_000_000, 300])
def test_equals_alignment_by_bytes(spark, folder, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(align_tokens(docs, folder).collect())
    assert [tuple(r)[1:] for r in found] == aligned_by_bytes(texts, folder)


def test_windows_of_a_text_are_aligned_together(folder, monkeypatch):
    """One step for all new windows of a text, none for those seen before."""
    both = token_alignment.TwoTokenizers(folder)
    windows, steps = token_alignment.Windows(both), []
    align = windows.align
    monkeypatch.setattr(windows, "align", lambda new: (steps.append(len(new)), align(new)))
    first = windows.divide(both.encode("misaligned tokenizers and misaligned words"))
    assert windows.divide(both.encode("words and tokenizers")) == [first[4], first[2], first[1]]
    assert steps == [4]


def test_odd_rows(odd, empty, folder):
    found = align_tokens(odd, folder).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert all((r["n_links"] > 0) == (r["groups_sha256"] != "") for r in found)
    assert align_tokens(empty, folder).collect() == []


def test_byte_tokens_equal_the_definition(folder):
    """Also for runs of blanks that the fast encoder gives up on."""
    tokens, definition = ByteTokens(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [*filter(None, odd_texts()), "a" + " " * 1_600_000 + "b", "\n" * 1_200_000]:
        assert tokens.encode(text) == definition.encode(text, add_special_tokens=False).ids
