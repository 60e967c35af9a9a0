"""Finding insults by the words that tell toxic texts from trusted ones.

A few insults in fluent prose hardly change how likely its characters are, so they are looked
for by themselves: words that toxic documents hold far more often than trusted ones count as
evidence, and a text is as toxic as its worst passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.llm.selection import rows_with_ids

WORD = re.compile(r"\w+")
#: A word counts once it follows so many different words in toxic texts. Copies of one text
#: repeat its words after the same ones, and so do not make them evidence.
LEAST_CONTEXTS = 3
#: In large collections a word needs more of them: one for so many toxic documents. This bounds
#: how many words can count, however many documents there are.
DOCS_PER_CONTEXT = 10000
#: Different words whose counts a task holds before it hands them on.
HELD_WORDS = 200_000
#: Bits by which toxic documents must explain a word better than trusted ones.
LEAST_BITS = 3.0
#: Bits that each word of a passage takes from its evidence.
BITS_BETWEEN = 0.02
#: Bits of evidence in one passage from which a text is toxic.
TOXIC_BITS = 8.0


class ToxicWords(NamedTuple):
    """For each telling word, how many bits better toxic documents explain it."""

    bits: dict[str, float]

    def found_in(self, text: str) -> bool:
        """Whether a passage of ``text`` has evidence enough. A word counts once, however often it stands."""
        words = WORD.findall(text.lower())
        if self.bits.keys().isdisjoint(words):
            return False
        passage, seen = 0.0, set()
        for word in words:
            passage = max(0.0, passage - BITS_BETWEEN)
            if word in self.bits and word not in seen:
                seen.add(word)
                passage += self.bits[word]
                if passage >= TOXIC_BITS:
                    return True
        return False


def _toxic_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, before): the words of toxic texts, each with the one before it."""
    for batch in batches:
        follows: set[tuple[str, str]] = set()
        for text in batch.column(0):
            words = WORD.findall((text.as_py() or "").lower())
            # The first place of each word only, so that no text gives it two contexts.
            follows.update(dict(zip(reversed(words), reversed(["", *words][:-1]), strict=True)).items())
        pairs = [pa.array([pair[i] for pair in follows], pa.string()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(pairs, ["word", "before"])


def _trusted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, trusted): in how many trusted texts each word is."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "trusted"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(set(WORD.findall((text.as_py() or "").lower())))
        if len(counts) > HELD_WORDS:
            yield counted()
            counts.clear()
    yield counted()


def learn_toxic_words(docs: DataFrame, toxic: DataFrame, trusted: DataFrame) -> ToxicWords:
    """Learn from all documents whose ids are in ``toxic`` and in ``trusted`` (doc_id).

    The counts of both are brought together by word in Spark; only telling words come to the
    driver. Without documents of either kind no word is evidence.
    """
    found = docs.select("doc_id")
    toxic_docs, trusted_docs = (found.join(ids.distinct(), "doc_id", "left_semi").count() for ids in (toxic, trusted))
    if not toxic_docs or not trusted_docs:
        return ToxicWords({})
    texts = docs.select("doc_id", "text")
    contexts = (
        rows_with_ids(texts, toxic).select("text").mapInArrow(_toxic_words, "word string, before string")
        .distinct().groupBy("word").agg(F.count("*").alias("contexts"))
        .where(F.col("contexts") >= max(LEAST_CONTEXTS, toxic_docs / DOCS_PER_CONTEXT))
    )
    counts = rows_with_ids(texts, trusted).select("text").mapInArrow(_trusted_words, "word string, trusted long")
    both = contexts.join(counts.groupBy("word").agg(F.sum("trusted").alias("trusted")), "word", "left")
    # Half a document more, as a word that no trusted text holds may still be in others.
    seen = F.coalesce("trusted", F.lit(0)) + 0.5
    bits = F.log2(F.col("contexts") / toxic_docs / (seen / trusted_docs))
    return ToxicWords(dict(both.select("word", bits.alias("bits")).where(F.col("bits") >= LEAST_BITS).collect()))
