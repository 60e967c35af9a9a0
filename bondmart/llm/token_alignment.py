"""Which tokens of one vocabulary stand for which of another, over a corpus.

Both tokenizers encode the whole text. Where tokens of both end at the same byte and the next
one begins with a space, the text is divided into windows. Most windows are single words, which
come back again and again, so each pair of id sequences is aligned once and then remembered.
How often two ids are linked in all documents tells which counterpart of a token is the usual one.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondmart.llm.byte_tokens import ByteTokens
from bondmart.llm.storage import store

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
#: A space before another blank or the end, where the next word's tokens depend on what is around them.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Words, and tokens in windows, that a task remembers before it starts anew.
WORDS_HELD = 1 << 19
TOKENS_HELD = 1 << 21
#: Every task holds the counts of pairs that make up more than one in so many of all links,
#: which are fewer than that; all others are joined.
FREQUENT = 1_000_000
#: A pair of ids is one 32-bit number: pieces have fewer ids than this, byte-level tokens at most twice as many.
IDS = 1 << 15
#: What follows an id where groups are written: another of its side, the other side, the next group, the next window.
MARKS = ",|;\n"

ENCODED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, linked binary, pair long, links long"
)
LINKED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, pair long, links long"
)


class TwoTokenizers:
    """Encodes texts with both vocabularies in ``folder``, as 16-bit ids."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor

        self.bytes = ByteTokens(folder)
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.spelled_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.spelled_a = self.bytes.spelled
        self.starts_a, self.starts_b = (
            np.array([token.startswith(b" ") for token in spelled]) for spelled in (self.spelled_a, self.spelled_b)
        )
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.unlike: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        """Encode all ``words`` as one text, and divide the ids where a token begins with a space."""
        text = " ".join(words)
        a, b = self.bytes.encode_plain(" " + text), self.pieces.encode(text)
        spelled = f" {text}".encode()
        exact = b"".join([self.spelled_a[i] for i in a]) == spelled == b"".join([self.spelled_b[i] for i in b])
        if len(words) == 1:
            self.known[text] = array("H", a).tobytes(), array("H", b).tobytes()
            if not exact:
                self.unlike.add(text)
        elif exact:
            parts = []
            for ids, starts in ((a, self.starts_a), (b, self.starts_b)):
                cuts, held = (2 * np.flatnonzero(starts[ids])).tolist(), array("H", ids).tobytes()
                parts.append([held[i:j] for i, j in pairwise([*cuts, len(held)])])
            self.known.update(zip(words, zip(*parts, strict=True), strict=True))
        else:
            for word in words:
                self._learn([word])

    def encode(self, text: str | None) -> list[tuple[bytes, bytes]]:
        """Ids of a space and ``text``, part by part; none if either tokenizer's tokens do not spell just that.

        No token of either vocabulary goes on from one word into the space before the next, so
        words that stand apart by single spaces are encoded once each. Other texts are one part.
        """
        if not text:
            return []
        words = [text] if LOOSE_SPACE.search(" " + text) else text.split(" ")
        if len(self.known) > WORDS_HELD:
            self.known.clear()
            self.unlike.clear()
        new = set(words).difference(self.known)
        if new:
            self._learn(list(new))
        if self.unlike and not self.unlike.isdisjoint(words):
            found = []
        else:
            found = [self.known[word] for word in words]
        if len(words) == 1:
            # A whole text hardly comes back, and may be long.
            self.known.pop(text, None)
            self.unlike.discard(text)
        return found


class Windows:
    """Numbers for the windows seen so far, with the alignment of each."""

    def __init__(self, both: TwoTokenizers):
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in spelled]) for spelled in (both.spelled_a, both.spelled_b))
        self.ids = max(len(self.sizes_a), len(self.sizes_b))
        #: Each id as it is written before each of the marks.
        self.names = np.array([f"{i}{mark}" for mark in MARKS for i in range(self.ids)], dtype=object)
        self.starts = both.starts_a
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[tuple[bytes, bytes], int] = {}
        self.tokens_a: list[int] = []
        self.tokens_b: list[int] = []
        self.groups: list[int] = []
        self.links: list[bytes] = []
        self.written: list[str] = []
        self.tokens = 0

    def align(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Number new ``windows``, and note the pairs of tokens that share a byte and the groups of each.

        The windows are laid end to end. A pair ends wherever a token does, a group where tokens of both do.
        """
        a, b = (np.frombuffer(b"".join(ids), "<u2").astype(np.int64) for ids in zip(*windows, strict=True))
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        is_end_a, is_end_b = np.zeros((2, ends_a[-1] + 1), dtype=bool)
        is_end_a[ends_a] = is_end_b[ends_b] = True
        ends, group_ends = np.flatnonzero(is_end_a | is_end_b), np.flatnonzero(is_end_a & is_end_b)
        window_ends = ends_a[np.cumsum([len(ids) // 2 for ids, _ in windows]) - 1]

        links = (a[ends_a.searchsorted(ends)] * IDS + b[ends_b.searchsorted(ends)]).astype("<u4").tobytes()
        cuts = [0, *(4 * ends.searchsorted(window_ends, "right")).tolist()]
        self.links += [links[i:j] for i, j in pairwise(cuts)]
        self.groups += np.diff(group_ends.searchsorted(window_ends, "right"), prepend=0).tolist()

        # A group's tokens of the first vocabulary are written before those of the second.
        group_a, group_b = group_ends.searchsorted(ends_a), group_ends.searchsorted(ends_b)
        before_a = np.append(0, ends_b.searchsorted(group_ends, "right"))[group_a]
        before_b = ends_a.searchsorted(group_ends, "right")[group_b]
        mark_b = np.where(is_end_a[ends_b], MARKS.index(";"), MARKS.index(","))
        mark_b[ends_b.searchsorted(window_ends)] = MARKS.index("\n")
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + before_a] = a + self.ids * np.where(is_end_b[ends_a], MARKS.index("|"), MARKS.index(","))
        order[np.arange(len(b)) + before_b] = b + self.ids * mark_b
        self.written += "".join(self.names[order].tolist()).splitlines()
        self.tokens += len(order)
        self.tokens_a += [len(ids) // 2 for ids, _ in windows]
        self.tokens_b += [len(ids) // 2 for _, ids in windows]
        self.numbers.update(zip(windows, range(len(self.numbers), len(self.links)), strict=True))

    def _cut(self, a: bytes, b: bytes) -> list[tuple[bytes, bytes]]:
        ids_a, ids_b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
        ends_a, ends_b = self.sizes_a[ids_a].cumsum(), self.sizes_b[ids_b].cumsum()
        is_end = np.zeros(ends_a[-1] + 1, dtype=bool)
        is_end[ends_b] = True
        cuts_a = np.flatnonzero(is_end[ends_a] & np.append(self.starts[ids_a[1:]], True)) + 1
        is_end[:] = False
        is_end[ends_a[cuts_a - 1]] = True
        cuts_b = np.flatnonzero(is_end[ends_b]) + 1
        parts = [
            [ids[i:j] for i, j in pairwise([0, *(2 * cuts).tolist()])] for ids, cuts in ((a, cuts_a), (b, cuts_b))
        ]
        return list(zip(*parts, strict=True))

    def divide(self, parts: list[tuple[bytes, bytes]]) -> list[int]:
        """The numbers of a text's windows, in order; of several parts each is a window."""
        windows = self._cut(*parts[0]) if len(parts) == 1 else parts
        found = list(map(self.numbers.get, windows))
        if None in found:
            # A new window may come twice in one text.
            self.align(list(dict.fromkeys([window for window, number in zip(windows, found, strict=True) if number is None])))
            found = list(map(self.numbers.get, windows))
        return found


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names=names)


def encode_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """A row for each document with the pairs of ids linked in it, and rows that count the pairs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TwoTokenizers(tokenizer_dir)
        windows = Windows(both)
        seen, row = [], TaskContext.get().partitionId() << 33

        def counts() -> pa.RecordBatch:
            times = np.bincount(np.concatenate([np.zeros(0, np.int64), *seen]), minlength=len(windows.links))
            pairs, place = np.unique(np.frombuffer(b"".join(windows.links), "<u4"), return_inverse=True)
            sizes = [len(links) // 4 for links in windows.links]
            links = np.bincount(place, np.repeat(times, sizes), minlength=len(pairs)).astype(np.int64)
            nothing = _record([], ENCODED)
            empty = [pa.nulls(len(pairs), kind) for kind in nothing.schema.types[:7]]
            return pa.RecordBatch.from_arrays([*empty, pa.array(pairs.astype(np.int64)), pa.array(links)], nothing.schema.names)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = windows.divide(both.encode(text.as_py()))
                written = ";".join([windows.written[i] for i in found])
                digest = hashlib.sha256(written.encode()).hexdigest() if found else ""
                sums = [sum([of[i] for i in found]) for of in (windows.tokens_a, windows.tokens_b, windows.groups)]
                rows.append((row, doc_id, *sums, digest, b"".join([windows.links[i] for i in found]), None, None))
                row += 1
                seen.append(np.array(found, dtype=np.int64))
                if windows.tokens > TOKENS_HELD:
                    yield counts()
                    windows.clear()
                    seen.clear()
            yield _record(rows, ENCODED)
        yield counts()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED)


def count_pairs(encoded: DataFrame) -> DataFrame:
    """(pair, count, best): how many links each pair of ids has, and whether its second id has none more frequent."""
    counts = encoded.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("links").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % IDS))
    return store(counts.withColumn("best", (F.col("count") == most).cast("long")))


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """How the two vocabularies' tokens of every document correspond.

    ``docs`` needs ``doc_id`` and ``text``. Returns (doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256): the numbers of byte-level tokens (a) and of pieces (b);
    of groups, the smallest parts in which tokens of both end together; of links, the pairs of
    tokens that share a byte; of links to the partner that the piece has most often in all
    documents, ties included; the sum of all links' counts; and a digest of the groups, written
    like ``a1,a2|b1;a3|b2``. Texts are encoded with a space before them. One that is null or
    empty, or that either vocabulary cannot spell exactly, has no tokens: zeros and an empty
    digest. Repeated rows are counted and returned as often as they occur, null ids stay null,
    and an empty table gives no rows.
    """
    encoded = store(encode_documents(docs, tokenizer_dir))
    pairs = count_pairs(encoded)
    total = pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    rows = pairs.where(F.col("count") * FREQUENT > total).orderBy("pair").collect()
    held = docs.sparkSession.sparkContext.broadcast(np.array(rows, dtype=np.int64).reshape(-1, 3))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with what is known here, and one for each rare pair in it."""
        pairs, counts, best = np.concatenate([held.value, [[np.iinfo(np.int64).max, 0, 0]]]).T.copy()
        for batch in batches:
            rows = []
            for row, doc_id, n_a, n_b, n_groups, digest, linked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.frombuffer(linked, "<u4").astype(np.int64)
                place = np.searchsorted(pairs, found)
                known = pairs[place] == found
                n_best, count = int(best[place[known]].sum()), int(counts[place[known]].sum())
                rows.append((row, doc_id, n_a, n_b, n_groups, len(found), n_best, count, digest, None, None))
                if not known.all():
                    for pair, times in zip(*np.unique(found[~known], return_counts=True), strict=True):
                        rows.append((row, *[None] * 5, 0, 0, None, int(pair), int(times)))
            yield _record(rows, LINKED)

    texts = encoded.where("row IS NOT NULL").drop("pair", "links")
    linked = texts.mapInArrow(link, LINKED).join(pairs, "pair", "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def total_of(column: str, value: str) -> F.Column:
        rare = F.coalesce(F.col("links") * F.col(value), F.lit(0))
        return F.sum(F.col(column) + rare).alias(column)

    return linked.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.max(n).alias(n) for n in numbers],
        total_of("n_best", "best"), total_of("count_sum", "count"), F.max("groups_sha256").alias("groups_sha256"),
    ).drop("row")
