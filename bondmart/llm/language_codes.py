"""Telling a text's language with error-correcting output codes.

Every language has a codeword, and for each bit a classifier over character n-grams says which
side of the languages a text is more like. The codeword that explains all answers at the least
loss wins, so a few wrong answers do no harm. If another is nearly as good, the text is marked
as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.llm.storage import settle

UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
#: n-grams have one to so many characters; their hashes have so many bits.
LONGEST_GRAM = 4
HASH_BITS = 16
#: Characters of a text that are looked at together.
CHUNK = 1 << 18
#: N-grams that a language's counts are mixed with, in the proportions of all languages.
PRIOR_GRAMS = 2000
#: Neighbouring n-grams overlap, so that a text tells as much as so many separate ones at most.
EVIDENCE = 40
#: A text is ambiguous if the chosen language's chance is below this.
CLEAR = 0.8


def hashed_grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of letters in the whole ``text``; a space stands for anything else."""
    text = f" {NO_LETTERS.sub(' ', text.lower()).strip()} "
    for start in range(0, len(text), CHUNK):
        points = np.frombuffer(text[start : start + CHUNK + LONGEST_GRAM - 1].encode("utf-32-le"), np.uint32).astype(np.uint64)
        named = np.zeros(len(points), dtype=np.uint64)
        for n in range(min(LONGEST_GRAM, len(points))):
            named = (named[: len(points) - n] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15) + points[n:]
            mixed = (named[:CHUNK] ^ (named[:CHUNK] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield (mixed >> np.uint64(64 - HASH_BITS)).astype(np.intp)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, in which any two rows differ in many places.

    Few languages get every way to divide them in two; for more, the best of some random
    codes whose columns have equally many of both.
    """
    if languages < 2:
        return np.ones((languages, 1))
    bits = 8 * (languages - 1).bit_length()
    ways = 2 ** (languages - 1) - 1
    if ways <= bits:
        return 1.0 - 2 * ((np.arange(1, ways + 1) >> np.arange(languages)[:, None]) & 1)
    draw = np.random.default_rng(0)
    halves = np.where(np.arange(languages) % 2 == 0, 1.0, -1.0)
    tries = (np.stack([draw.permutation(halves) for _ in range(bits)], axis=1) for _ in range(50))
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


class LanguageModel(NamedTuple):
    """The languages, their codewords, and what each hashed n-gram says about each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def chances(self, text: str) -> np.ndarray:
        """How likely each language is, by the loss of its codeword against the classifiers' answers."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for grams in hashed_grams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        answers = total * min(1.0, EVIDENCE / count)
        loss = np.logaddexp(0, -self.code * answers).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        return likely / likely.sum()


def count_grams(texts: DataFrame) -> DataFrame:
    """(lang, gram, count) over all ``texts`` (lang, text), summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(language: str) -> pa.RecordBatch:
            seen = np.flatnonzero(counts[language])
            columns = [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(counts[language][seen])]
            return pa.RecordBatch.from_arrays(columns, ["lang", "gram", "count"])

        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if language not in counts:
                    if len(counts) == 100:
                        first = next(iter(counts))
                        yield rows(first)
                        del counts[first]
                    counts[language] = np.zeros(2**HASH_BITS, dtype=np.int64)
                for grams in hashed_grams(text.as_py()):
                    np.add.at(counts[language], grams, 1)
        for language in counts:
            yield rows(language)

    found = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, count long")
    return found.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit_languages(docs: DataFrame, training: Column) -> LanguageModel:
    """Learn from the rows of ``docs`` (text, lang) for which ``training`` holds.

    Rows without a text or a language are passed over. All others are counted, whatever their
    number. Each language has the same say in a classifier, however many documents it has.
    The driver gets one row for each language and one for each of 65,536 hashed n-grams.
    """
    counts = settle(count_grams(docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull())))
    totals = dict(counts.groupBy("lang").agg(F.sum("count")).orderBy("lang").collect())
    languages, code = list(totals), codewords(len(totals))
    sizes = np.array(list(totals.values()), dtype=float) + PRIOR_GRAMS
    weights = np.zeros((2**HASH_BITS, code.shape[1]), dtype=np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, code, weights)
    rows = [(name, float(size), signs.tolist()) for name, size, signs in zip(languages, sizes, code, strict=True)]
    table = docs.sparkSession.createDataFrame(rows, "lang string, size double, signs array<double>")
    share = F.col("count") / F.col("size")
    sides = [F.sum(F.when(F.get("signs", F.lit(bit)) == side, share).otherwise(0.0)) for bit in range(code.shape[1]) for side in (1, -1)]
    found = counts.join(F.broadcast(table), "lang").groupBy("gram").agg(F.sum("count"), F.array(*sides)).collect()
    prior = np.stack([(PRIOR_GRAMS / sizes) @ (code == side) for side in (1, -1)], axis=1)
    members = np.stack([(code == side).sum(axis=0) for side in (1, -1)], axis=1)
    for gram, count, shares in found:
        sums = np.array(shares).reshape(-1, 2) + prior * count / sum(totals.values())
        weights[gram] = np.log(sums / members) @ (1, -1)
    return LanguageModel(languages, code, weights)


def tell_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``, from ``text`` alone.

    The score is the chosen language's chance, from 0 to 1. A text that is null or has no
    letter is in no language, ``und``, with score 0; so is every text if the model knows no
    language. Repeated rows are judged alike, null ids stay null, other columns are ignored,
    and an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = held.value.languages
        for batch in batches:
            told = []
            for text in batch.column(1):
                text = text.as_py() or ""
                if languages and any(map(str.isalpha, text)):
                    chances = held.value.chances(text)
                    best = int(chances.argmax())
                    told.append((languages[best], float(chances[best]), bool(chances[best] < CLEAR)))
                else:
                    told.append((UNKNOWN, 0.0, False))
            names, scores, unclear = zip(*told, strict=True) if told else ((), (), ())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(tell, "doc_id long, lang_pred string, score double, ambiguous boolean")
