"""Packing tokenised documents into training sequences of several lengths.

Every document is cut into windows of the longest length; its rest goes to the tier of
the shortest length that holds it. Each tier is packed on its own, and what a window has
left is filled from shorter tiers, first with whole rests, then with the front of one. All
sequences but the last of a partition are therefore full, and each token is in exactly one.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bondmart.llm.byte_tokens import ByteTokens

TIERS = (1024, 512, 256, 128)
END_ID = 0
#: Rests that wait before they are packed, and tokens of the sequences in one step group.
POOL = 4096
STEP_TOKENS = 16384

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier long, step_group long"
)
Piece = tuple[int | None, int, np.ndarray, int]


class TierPacker:
    """Turns documents' token ids into full sequences; holds at most one pool of rests."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = sorted(tiers)
        self.pool: list[Piece] = []
        self.full: list[tuple[int, list[Piece]]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest = self.tiers[-1]
        whole = len(ids) - len(ids) % longest
        for start in range(0, whole, longest):
            piece = (doc_id, start, ids[start : start + longest], len(ids))
            self.full.append((longest, [piece]))
        if whole < len(ids):
            self.pool.append((doc_id, whole, ids[whole:], len(ids)))

    def pack(self, last: bool = False) -> list[tuple[int, list[Piece]]]:
        """The full sequences so far, with their lengths; the last one may stay open."""
        rests = sorted(self.pool, key=_length)
        self.pool = []
        while rests:
            window = [rests.pop()]
            tier = next(t for t in self.tiers if t >= _length(window[0]))
            gap = tier - _length(window[0])
            while gap and rests:
                fits = bisect_right(rests, gap, key=_length)
                if fits:
                    window.append(rests.pop(fits - 1))
                else:
                    doc_id, start, ids, total = rests.pop(0)
                    window.append((doc_id, start, ids[:gap], total))
                    insort(rests, (doc_id, start + gap, ids[gap:], total), key=_length)
                gap -= _length(window[-1])
            if gap and not last:
                self.pool = window
            else:
                self.full.append((tier if not gap else self.tiers[-1], window))
        done, self.full = self.full, []
        return done


def _length(piece: Piece) -> int:
    return len(piece[2])


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A group for each sequence: one length a group, attention cost (length squared) evened out."""
    groups, first = [0] * len(sequences), 0
    for tier in sorted({t for t, _ in sequences}):
        cost = {
            i: sum(_length(p) ** 2 for p in pieces)
            for i, (t, pieces) in enumerate(sequences)
            if t == tier
        }
        n = -(-len(cost) * tier // step_tokens)
        for place, i in enumerate(sorted(cost, key=cost.get, reverse=True)):
            turn, seat = divmod(place, n)
            groups[i] = first + (n - 1 - seat if turn % 2 else seat)
        first += n
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row for each piece of a document: where it comes from and where it is packed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``ids`` holds the
    piece's token ids as little-endian 32-bit numbers; a document's ids end with id 0, so a
    null or empty text is one token. ``tier`` is the sequence's length with padding. Repeated
    rows are packed again, null ids stay null, and an empty table gives no rows. The work is
    done where the rows are read; each partition ends with at most one sequence to pad.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = ByteTokens(tokenizer_dir), TierPacker(tiers)
        sequence = group = TaskContext.get().partitionId() << 33

        def rows(last: bool = False) -> pa.RecordBatch:
            nonlocal sequence, group
            packed = packer.pack(last)
            columns: list[list] = [[] for _ in range(9)]
            groups = step_groups(packed, step_tokens)
            for (tier, pieces), step in zip(packed, groups, strict=True):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    row = (
                        doc_id, start, len(ids), ids.tobytes(), total,
                        sequence, offset, tier, group + step,
                    )
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            group += max(groups, default=-1) + 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokens.encode(text.as_py() or "")
                packer.add(doc_id.as_py(), np.array([*ids, END_ID], dtype="<u4"))
                if len(packer.pool) + len(packer.full) >= POOL:
                    yield rows()
        yield rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
