"""Limiting stored history to what a run requested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.operators.quality import as_date
from bondmart.schema import RAW_COLUMNS


def history_scope(raw: DataFrame, board: str, start, end) -> DataFrame:
    """Raw rows of one board (exact text) landed within [start, end]."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"empty date range: {lo} > {hi}")
    return raw.where(
        (F.col("BOARDID") == F.lit(board)) & F.col("load_date").between(F.lit(lo), F.lit(hi))
    )


def history_for_securities(listed: DataFrame, raw: DataFrame, board: str) -> DataFrame:
    """Each listed entry paired with its stored history of the list's day on ``board``.

    An inner equi-join on (id, day): an id listed twice yields its rows
    twice, an id without history yields nothing. The join keys include the
    day, so one bond's whole history never lands in one task; AQE splits a
    (bond, day) partition that is still too large and broadcasts the listed
    side when its measured size allows.
    """
    entries = listed.select(
        "list_id", "pos", F.col("secid").alias("_secid"), F.col("load_date").alias("_day")
    )
    history = raw.where(F.col("BOARDID") == F.lit(board))
    joined = entries.join(
        history,
        (F.col("_secid") == history["SECID"]) & (F.col("_day") == history["load_date"]),
        "inner",
    )
    return joined.select("list_id", "pos", *[history[c] for c in RAW_COLUMNS])
