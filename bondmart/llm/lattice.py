"""Language-model scores from a lattice of subwords.

A word can be spelled with the pieces of an existing vocabulary in many ways. Each piece has
a probability, learned from how often the vocabulary's own segmentation uses it in training
texts, and a word's probability is the sum over all ways, computed from left to right in
log space. A word seen in training is also one arc of its own across the whole lattice.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.llm.storage import settle

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
LONGEST_PIECE = 16
#: Taken from each training word's count and given to the spelling of words with pieces.
DISCOUNT = 0.5
#: Every task holds the scores of words that make up more than one in so many of all words,
#: which are fewer than that; all others are joined.
FREQUENT = 1_000_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000


def load_pieces(folder: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(folder, PIECES))


def split_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A to Z in lower case."""
    return (text or "").encode().lower().split()


def word_spelling(word: str, pieces: dict[str, float]) -> float:
    """Natural log of the summed probability of all ways to spell ``word`` with ``pieces``.

    A character that is no piece is spelled with those of its bytes.
    """
    text = SPACE + word
    ways = [0.0]
    for end in range(1, len(text) + 1):
        found = [
            ways[start] + pieces[text[start:end]]
            for start in range(max(0, end - LONGEST_PIECE), end)
            if text[start:end] in pieces
        ]
        if text[end - 1] not in pieces:
            found.append(ways[-1] + sum(pieces[f"<0x{b:02X}>"] for b in text[end - 1].encode()))
        best = max(found)
        ways.append(best + math.log(sum([math.exp(way - best) for way in found])) if len(found) > 1 else best)
    return ways[-1]


def learn_pieces(words: DataFrame, tokenizer_dir: str) -> dict[str, float]:
    """Natural log probabilities of the vocabulary's pieces in the distinct ``words``.

    Each word counts once, since spelling stands in for words that are rare. No piece is
    impossible. The counts that come to the driver are as many as the vocabulary has pieces,
    whatever the corpus.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(tokenizer_dir)
        used = np.zeros(vocabulary.get_piece_size(), dtype=np.int64)
        for batch in batches:
            found = vocabulary.encode([word.decode() for word in batch.column(0).to_pylist()], num_threads=1)
            used += np.bincount([i for ids in found for i in ids], minlength=len(used))
        ids = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(used[ids])], ["id", "used"])

    counts = words.select("word").mapInArrow(segment, "id long, used long")
    vocabulary = load_pieces(tokenizer_dir)
    used = np.full(vocabulary.get_piece_size(), 0.1)
    for piece, times in counts.groupBy("id").agg(F.sum("used")).collect():
        used[piece] += times
    logs = np.log(used / used.sum())
    return {vocabulary.id_to_piece(i): float(logs[i]) for i in range(len(used))}


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all ``texts``, summed in each task before they are exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py()))
                if len(counts) > COUNTED:
                    yield rows()
                    counts = Counter()
        yield rows()

    found = texts.select("text").mapInArrow(count, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


class TokenModel(NamedTuple):
    """What a token's two scores need besides its own count."""

    texts: int
    words: int
    distinct: int
    smoothing: float
    pieces: dict[str, float]

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    def base(self, count: int) -> float:
        distinct = self.distinct + (self.texts > 0)
        return math.log10((count + self.smoothing) / (self.tokens + self.smoothing * (distinct + 1)))

    def end(self) -> float:
        return math.log10((self.texts + 0.5) / (self.tokens + 1))

    def word(self, word: bytes, count: int) -> float:
        spelled = (DISCOUNT * self.distinct + 0.5) * math.exp(word_spelling(word.decode(), self.pieces))
        known = max(count - DISCOUNT, 0.0)
        if known or spelled:
            return math.log10((known + spelled) / (self.tokens + 1))
        logs = word_spelling(word.decode(), self.pieces) / math.log(10)
        return logs + math.log10((DISCOUNT * self.distinct + 0.5) / (self.tokens + 1))


def score_texts(
    docs: DataFrame, tokenizer_dir: str, training: Column, smoothing: float = 1.0
) -> DataFrame:
    """Each text's log10 probability under the lattice, and under plain word counts.

    ``docs`` needs ``doc_id`` and ``text``; the rows for which ``training`` holds are learned
    from. Returns (doc_id, trained, n_tokens, n_known, train_tokens, base_score, score). Tokens
    are words and an end for each text, so a null or empty text has one. The base gives a
    token ``(count + smoothing) / (all + smoothing * (distinct + 1))``. Repeated rows are
    scored, and learned from, as often as they occur; null ids stay null; an empty table
    gives no rows.

    Frequent words, of which there is a fixed number at most, are scored where the text is read. The others
    are joined with their counts, one row for each text and word.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("trained")
    )
    counts = settle(count_words(texts.where("trained")))
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    pieces = learn_pieces(counts, tokenizer_dir)
    model = TokenModel(texts.where("trained").count(), words, distinct, smoothing, pieces)
    scored = "text long, doc_id long, trained boolean, tokens long, known long, base double, score double"

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            scores = [(word, count, model.base(count), model.word(word, count)) for word, count in pairs]
            columns = [pa.array(c) for c in zip(*scores, strict=True)] or [[]] * 4
            yield pa.RecordBatch.from_arrays(columns, ["word", "count", "base", "score"])

    most = counts.where(F.col("count") * FREQUENT > words)
    rows = most.mapInArrow(score_frequent, "word binary, count long, base double, score double").collect()
    frequent = docs.sparkSession.sparkContext.broadcast({bytes(r[0]): (r[2], r[3]) for r in rows})

    def score_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what is known here, and one for each word that is left."""
        number = TaskContext.get().partitionId() << 33
        held = frequent.value
        end = (int(model.texts > 0), model.base(model.texts), model.end())
        for batch in batches:
            words, times, rows, here = [], [], [], []
            for text in batch.column(1):
                found = split_words(text.as_py())
                known, base, score = end
                # A space never begins a word, so this row meets no count when words are joined.
                rows.append(len(words))
                words.append(b" %d" % (number + len(rows)))
                times.append(len(found) + 1)
                for word, count in Counter(found).items():
                    scores = held.get(word)
                    if scores:
                        known += count
                        base += count * scores[0]
                        score += count * scores[1]
                    else:
                        words.append(word)
                        times.append(count)
                here.append((known, base, score))
            texts = np.repeat(np.arange(len(rows)), np.diff([*rows, len(words)]))
            own = np.full(len(words), -1)
            own[rows] = np.arange(len(rows))
            first = pa.array(own, mask=own < 0)
            sums = np.zeros((len(words), 3))
            sums[rows] = np.array(here).reshape(-1, 3)
            columns = [
                pa.array(number + 1 + texts), batch.column(0).take(first), batch.column(2).take(first),
                pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2]),
            ]
            names = ["text", "doc_id", "trained", "word", "tokens", "known", "base", "score"]
            yield pa.RecordBatch.from_arrays(columns, names)
            number += len(rows)

    def score_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = lru_cache(2**16)(lambda word, count: (model.base(count), model.word(word, count)))
        for batch in batches:
            text, doc_id, trained, word, *numbers, count = batch.columns
            tokens, known, base, total = (column.to_numpy() for column in numbers)
            is_text = trained.is_valid().to_numpy(zero_copy_only=False)
            count = count.fill_null(0).to_numpy()
            pairs = zip(word.to_pylist(), count.tolist(), is_text.tolist(), strict=True)
            scores = np.array([(0.0, 0.0) if whole else score(word, n) for word, n, whole in pairs]).reshape(-1, 2)
            columns = [
                np.where(is_text, tokens, 0),
                np.where(is_text, known, tokens * (count > 0)),
                base + tokens * scores[:, 0],
                total + tokens * scores[:, 1],
            ]
            names = ["text", "doc_id", "trained", "tokens", "known", "base", "score"]
            yield pa.RecordBatch.from_arrays([text, doc_id, trained, *map(pa.array, columns)], names)

    here = "text long, doc_id long, trained boolean, word binary, tokens long, known long, base double, score double"
    joined = texts.mapInArrow(score_here, here).join(counts, "word", "left")
    parts = joined.select("text", "doc_id", "trained", "word", "tokens", "known", "base", "score", "count")
    return (
        parts.mapInArrow(score_left, scored)
        .groupBy("text")
        .agg(
            F.max("doc_id").alias("doc_id"), F.max("trained").alias("trained"),
            F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        )
        .drop("text")
    )
