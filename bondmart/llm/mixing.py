"""Mixing sources to target weights by balanced sampling.

A source's share of the mix says how often each of its documents is taken: some whole
times, and once more with a probability. The cube method turns the probabilities into
decisions: it moves those of three documents at a time along the direction that changes
neither the number of documents nor the number of words, until one of them is decided.
What is left at the end is small enough to try every choice.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondmart.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Documents decided together, undecided ones a group passes on, and groups joined in the next step.
GROUP_ROWS = 1000
LANDING = 12
JOINED = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Each source's size and target: (source, source_documents, source_size, target).

    Sources in code-point order, null last, take the weights in turn. A target is the
    source's weight times a common level, but at most ``most_copies`` times its size; the
    level is the one at which the targets add up to all sizes. Only one row for each source
    is ordered here.
    """
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("source_documents"), F.sum("size").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_copies)
    rank = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = rank.rowsBetween(Window.unboundedPreceding, -1)
    onward = rank.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        sources.withColumns({"place": place, "weight": weight, "most": most})
        .withColumn("level", free / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
        .select("source", "source_documents", "source_size", "target")
    )


def decide(sizes: list[int], chances: list[float], draw: random.Random, keep: int) -> list[float]:
    """The chances after the flight: 0 or 1, but for at most ``keep`` documents or two.

    The sums of the chances and of the chances times the sizes stay as they are.
    """
    chances = list(chances)
    open_ones = [i for i, p in enumerate(chances) if 0 < p < 1]
    waiting, moving = open_ones[::-1], []
    while len(waiting) + len(moving) > keep and (waiting or len(moving) == 3):
        while waiting and len(moving) < 3:
            moving.append(waiting.pop())
        if len(moving) < 3:
            break
        a, b, c = (sizes[i] for i in moving)
        way = (c - b, a - c, b - a) if len({a, b, c}) > 1 else (1, -1, 0)
        there = [(chances[i], w) for i, w in zip(moving, way, strict=True) if w]
        ahead = min((1 - p) / w if w > 0 else p / -w for p, w in there)
        back = min(p / w if w > 0 else (1 - p) / -w for p, w in there)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, w in zip(moving, way, strict=True):
            p = chances[i] + step * w
            chances[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        moving = [i for i in moving if 0 < chances[i] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Of all choices with the expected number of documents, rounded, the one nearest in words."""
    choices = (np.arange(2 ** len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    documents = np.abs(choices.sum(axis=1) - chances.sum()) < 1
    words = np.abs(choices @ sizes - chances @ sizes)
    return choices[np.where(documents, words, np.inf).argmin()]


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns (doc_id, source, size, source_size, target, copies) for every row of ``docs``,
    which needs ``doc_id``, ``source`` and ``text``. Sizes are words; a null text has none.
    Null sources form one source, repeated rows are documents of their own, and an empty
    table gives no rows. Decisions depend on ids, sizes and ``seed`` alone, so a rerun agrees
    on any cluster. A source is decided in groups of about a thousand documents, whose few
    undecided ones meet in ever fewer groups; no task holds a whole source.
    """
    # Whole numbers with nulls among them would pass through Python as fractions, and lose digits.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")).alias("doc_id")
    no_id = F.col("doc_id").isNull().alias("no_id")
    sizes = settle(docs.select(number, no_id, "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    spread = F.xxhash64("doc_id", F.lit(seed))
    groups = F.ceil(F.col("source_documents") / GROUP_ROWS)
    undecided = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.floor(rate))
        .withColumn("chance", rate - F.col("copies"))
        .withColumn("part", F.pmod(spread, groups))
        .drop("of", "source_documents")
    )
    schema = undecided.schema.simpleString()[7:-1]

    def flight(last: bool):
        def decided(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["no_id", "doc_id", "size"], ignore_index=True)
            draw = random.Random(f"{seed} {rows['source'][0]} {rows['part'][0]} {len(rows)}")
            order = draw.sample(range(len(rows)), len(rows))
            rows = rows.iloc[order].reset_index(drop=True)
            chances = np.array(decide(rows["size"].tolist(), rows["chance"].tolist(), draw, LANDING))
            left = np.flatnonzero((chances > 0) & (chances < 1))
            if last and len(left):
                chances[left] = land(rows["size"].to_numpy()[left], chances[left])
            return rows.assign(chance=chances)

        return decided

    done = []
    for joined in (1, JOINED, None):
        part = F.lit(0).cast("long") if joined is None else F.floor(F.col("part") / joined)
        step = settle(
            undecided.withColumn("part", part)
            .groupBy("source", "part")
            .applyInPandas(flight(joined is None), schema)
        )
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(step.where(~is_open))
        undecided = step.where(is_open)
    return reduce(DataFrame.unionByName, done).select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "source", "size", "source_size", "target",
        (F.col("copies") + F.col("chance")).cast("long").alias("copies"),
    )
