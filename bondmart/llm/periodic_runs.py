"""Finding passages in which words repeat with a fixed period, and cutting them to one period.

In a run with period q every word equals the one q places on. Runs of all lengths are found
tile by tile: periods from P to 2P are looked for at every 2P-th word, where each run of four
periods has a boundary with P matching words behind it. How far words match to both sides of a
boundary gives a fragment of a run, and fragments of one document and period are stitched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondmart.llm.storage import text_hash

GAP = r"[\x20\x09-\x0D]+"
#: A run has so many periods and words at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Words of the smallest tiles. Those of the next scale are so many times as long, and
#: neighbours share one part in as many as PARTS.
TILE_WORDS = 1 << 14
SCALE = 16
PARTS = 4
#: Words compared at once.
COMPARED = 1 << 22

FRAGMENTS = "doc_id long, text_hash long, period long, start long, end long"
RUNS = "array<struct<start: long, period: long, length: long>>"


def text_tiles(texts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc_id, text_hash, offset, words): overlapping tiles of every text, in words.

    A text of up to ``tile_words`` words is one tile. A longer one is cut into such tiles, then
    into ever longer ones until it fits into one. A run with a period of up to a sixteenth of
    a tile's words lies in the tiles of that scale with four periods or more of each part.
    """
    words = F.filter(F.split("text", GAP), lambda word: word != "")
    # A text of so few characters cannot have more words, so most texts are never split here.
    is_short = F.length("text") < 2 * tile_words
    whole = texts.where(is_short).select("doc_id", "text_hash", F.lit(0).cast("long").alias("offset"), F.col("text").alias("words"))
    parts = texts.where(~is_short).withColumn("all", words)
    count = F.size("all").cast("long")
    # Where the words fill a scale exactly, rounding may add one more, which does no harm.
    scales = F.greatest(F.ceil(F.log(count / tile_words) / math.log(SCALE) + 1e-9), F.lit(0)).cast("int")
    size = (F.pow(F.lit(SCALE), F.col("scale")) * tile_words).cast("long")
    last = F.greatest(F.ceil((count - F.col("size")) / F.col("step")), F.lit(0))
    cut = (
        parts.withColumn("scale", F.explode(F.sequence(F.lit(0), scales)))
        .withColumn("size", size)
        .withColumn("step", F.floor(F.col("size") * (PARTS - 1) / PARTS))
        .withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("offset", F.col("tile") * F.col("step"))
    )
    piece = F.array_join(F.slice("all", (F.col("offset") + 1).cast("int"), F.col("size").cast("int")), " ")
    return whole.unionByName(cut.select("doc_id", "text_hash", "offset", piece.alias("words")))


def _matches(words: np.ndarray, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Whether the words at ``at`` equal those a period on; outside of ``words`` nothing does."""
    there = at + periods
    inside = (at >= 0) & (there < len(words))
    return inside & (words[np.clip(at, 0, len(words) - 1)] == words[np.clip(there, 0, len(words) - 1)])


def _reach_ahead(words: np.ndarray, bounds: np.ndarray, periods: np.ndarray, least: int) -> np.ndarray:
    """Which boundaries have ``least`` matching words from there on, in steps that drop the others early."""
    left, done = np.arange(len(bounds)), 0
    while len(left) and done < least:
        step = min(max(done, 8), least - done, max(1, COMPARED // len(left)))
        at = bounds[left, None] + np.arange(done, done + step)
        left = left[_matches(words, at, periods[left, None]).all(axis=1)]
        done += step
    return left


def _fragments(words: np.ndarray, bounds: np.ndarray, periods: np.ndarray, octave: int) -> np.ndarray:
    """(period, start, end) of the matching words around each boundary, as far as its tile goes."""
    back, ahead = 2 * octave, 3 * octave
    found = []
    for i in range(0, len(bounds), max(1, COMPARED // (back + ahead))):
        some = slice(i, i + max(1, COMPARED // (back + ahead)))
        at = bounds[some, None] + np.arange(-back, ahead)
        same = np.pad(_matches(words, at, periods[some, None]), ((0, 0), (1, 1)))
        before = np.argmin(same[:, back::-1], axis=1)
        after = np.argmin(same[:, back + 1 :], axis=1)
        found.append(np.stack([periods[some], bounds[some] - before, bounds[some] + after], axis=1))
    return np.concatenate(found)


def _join_fragments(parts: np.ndarray) -> np.ndarray:
    """The same intervals with those of one period that touch made one."""
    # Of two fragments of one run, the one that begins later ends no earlier.
    parts = parts[np.lexsort((parts[:, 2], parts[:, 1], parts[:, 0]))]
    begins = np.ones(len(parts), dtype=bool)
    begins[1:] = (parts[1:, 0] != parts[:-1, 0]) | (parts[1:, 1] > parts[:-1, 2])
    first = np.flatnonzero(begins)
    return np.stack([parts[first, 0], parts[first, 1], np.maximum.reduceat(parts[:, 2], first)], axis=1)


def find_fragments(words: np.ndarray, longest: int) -> np.ndarray:
    """(period, start, end) for the runs in ``words``: each word from start to end equals the one a period on.

    ``longest`` is the length of the longest text among them. The work for each octave of
    periods is in proportion to the number of words. Multiples of a run's period are passed
    over: within a known run, matches at such a distance say nothing new.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    run_end, run_period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    named, octave = words.astype(np.uint64), 1
    while LEAST_PERIODS * octave <= longest:
        tiles = np.pad(named, (0, -len(named) % (2 * octave))).reshape(-1, 2 * octave)
        tile, place = np.nonzero(tiles[:, octave:] == tiles[:, :1])
        bounds, periods = tile * 2 * octave, place + octave
        there = np.minimum(bounds, len(words) - 1)
        new = (periods % run_period[there] != 0) | (bounds + periods + run_period[there] > run_end[there])
        bounds, periods = bounds[new], periods[new]
        left = _reach_ahead(words, bounds, periods, octave)
        if len(left):
            runs = _join_fragments(_fragments(words, bounds[left], periods[left], octave))
            runs = runs[runs[:, 2] - runs[:, 1] >= (LEAST_PERIODS - 1) * runs[:, 0]]
            found.append(runs)
            for period, start, end in runs.tolist():
                part = slice(start, end + period)
                further = run_end[part] < end + period
                run_end[part][further], run_period[part][further] = end + period, period
        if octave < 8:
            # From one word to two, four and eight: a name for each word with those after it.
            named = named * np.uint64(0x9E3779B97F4A7C15) + np.append(named[octave:], np.zeros(min(octave, len(named)), np.uint64))
        octave *= 2
    return np.concatenate(found)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of every tile. The tiles of a batch are solved together, divided by words of their own."""
    for batch in batches:
        numbers: dict[bytes, int] = {}
        words, starts = [], []
        for place, text in enumerate(batch.column(3)):
            starts.append(len(words))
            words += [numbers.setdefault(word, len(numbers)) for word in text.as_py().encode().split()]
            words.append(-1 - place)
        starts.append(len(words))
        found = find_fragments(np.array(words, dtype=np.int64), int(np.diff(starts).max(initial=0)))
        tile = np.searchsorted(starts, found[:, 1], side="right") - 1
        shift = batch.column(2).to_numpy()[tile] - np.array(starts)[tile]
        places = pa.array(tile)
        columns = [
            batch.column(0).take(places), batch.column(1).take(places), pa.array(found[:, 0]),
            pa.array(found[:, 1] + shift), pa.array(found[:, 2] + shift),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FRAGMENTS.split(", ")])


def stitch(fragments: DataFrame) -> DataFrame:
    """(doc_id, text_hash, runs): each document's runs by start and period, from all its fragments."""
    key = ["doc_id", "text_hash", "period"]
    earlier = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    whole = (
        fragments.withColumn("apart", apart).withColumn("run", F.sum("apart").over(upto))
        .groupBy(*key, "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    )
    runs = whole.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    return runs.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_py().encode().split()
            kept, done = [], 0
            for first, last in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs.as_py()):
                kept += words[done:first]
                done = max(done, last)
            texts.append(b" ".join(kept + words[done:]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
        )


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``, which needs ``doc_id`` and ``text``.

    A run is a stretch of words with a smallest period, as long as it goes, of at least four
    periods and six words; ``runs`` has the (start, period, length) of each in words, by start
    and period. ``collapsed`` is the text without what follows a run's first period, its words
    joined by one space. Words are divided by ASCII white space. A null or empty text has no
    runs and collapses to an empty one. Repeated rows are judged alike, null ids stay null,
    other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), text_hash().alias("text_hash")
    )
    found = stitch(text_tiles(texts, tile_words).mapInArrow(_solve, FRAGMENTS))
    found = found.withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))
    runs = F.coalesce("runs", F.array().cast(RUNS)).alias("runs")
    return texts.join(found, same, "left").select("doc_id", "text", runs).mapInArrow(
        _collapse, f"doc_id long, runs {RUNS}, collapsed string"
    )
