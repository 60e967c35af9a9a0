"""Security lists: pages of the exchange's bond list -> listed ids -> history requests.

A list page is ``{"securities": {"columns": [...], "data": [[...], ...]}}``.
Each page is parsed once under a declared schema, and exploded into one row
per entry carrying its position in the day's list (the page's ``start`` plus
the entry's index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondmart.functions.documents import cell_text, table_block

DEFAULT_BOARD = "TQOB"
DEFAULT_HOST = "https://iss.exchange.example"
DEFAULT_LIMIT = 100


def securities_scan(pages: DataFrame) -> DataFrame:
    """One row per entry of every successful list page.

    Pages with a status other than 200, a body that is not one JSON object, or no
    ``securities`` block give no rows and no error. Cells are the entry's
    values as text, numbers as written (JSON null stays null); a null entry gives null cells.
    """
    block = table_block(F.col("body"), "securities")["securities"].alias("block")
    parsed = pages.where(F.col("status") == 200).select("list_id", "load_date", "start", block)
    good = parsed.where(
        F.col("block").isNotNull()
        & F.col("block.columns").isNotNull()
        & F.col("block.data").isNotNull()
    )
    entries = good.select(
        "list_id",
        "load_date",
        "start",
        F.col("block.columns").alias("columns"),
        F.posexplode("block.data").alias("index", "cells"),
    )
    return entries.select(
        "list_id",
        "load_date",
        (F.col("start") + F.col("index")).cast("int").alias("pos"),
        "columns",
        F.transform("cells", cell_text).alias("cells"),
    )


def _secid_slot(scan: DataFrame) -> DataFrame:
    """Attach the position of ``SECID`` in the header; a header without it fails the job."""
    slot = F.array_position("columns", "SECID")
    checked = F.when(slot > 0, slot).otherwise(
        F.raise_error(F.concat(F.lit("list page has no SECID column: list_id="),
                               F.col("list_id").cast("string")))
    )
    return scan.withColumn("_slot", checked.cast("int"))


def _reject_reason():
    cells = F.col("cells")
    secid = F.get(cells, F.col("_slot") - 1)
    return (
        F.when(cells.isNull(), F.lit("null_row"))
        .when(F.size(cells) == 0, F.lit("empty_row"))
        .when(F.size(cells) < F.col("_slot"), F.lit("short_row"))
        .when(secid.isNull(), F.lit("null_id"))
        .when(secid == F.lit(""), F.lit("empty_id"))
    )


def secid_extract(scan: DataFrame) -> DataFrame:
    """Valid ids in list order, repeats and surrounding blanks kept."""
    slotted = _secid_slot(scan)
    return slotted.where(_reject_reason().isNull()).select(
        "list_id",
        "load_date",
        "pos",
        F.get(F.col("cells"), F.col("_slot") - 1).alias("secid"),
    )


def list_entry_rejects(scan: DataFrame) -> DataFrame:
    """Entries that give no usable id, with the first reason that applies."""
    slotted = _secid_slot(scan)
    return slotted.select("list_id", "load_date", "pos", _reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def first_n_securities(ids: DataFrame, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` valid ids of each day's list by position; nothing is ranked.

    ``row_number() <= n`` is planned as a group limit: every partition keeps
    at most ``n`` rows per day before the shuffle, so a day's whole list
    never has to travel to one task.
    """
    if n is None:
        return ids
    order = Window.partitionBy("load_date").orderBy(F.col("pos"), F.col("list_id"))
    return (
        ids.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def listing_spans(ids: DataFrame) -> DataFrame:
    """Per valid listed id: first and last list day, list days it appeared on, entries.

    Tracks how the listed bond universe changes: new listings, bonds that
    left the list, gaps. Ids are exact text, so a trailing-space id is its own
    entry; an id listed twice on one day (two boards) counts two entries and
    one day. Every part is aggregated before the shuffle, so a bond listed on
    every day costs one partial row per partition and day.
    """
    return ids.groupBy("secid").agg(
        F.min("load_date").alias("first_listed"),
        F.max("load_date").alias("last_listed"),
        F.count_distinct("load_date").alias("days_listed"),
        F.count(F.lit(1)).alias("entries"),
    )


def history_requests(
    ids: DataFrame, board: str = DEFAULT_BOARD, host: str = DEFAULT_HOST
) -> DataFrame:
    """One history request per listed id for its list's day (from = till = that day)."""
    day = F.date_format("load_date", "yyyy-MM-dd")
    url = F.concat(
        F.lit(f"{host}/iss/history/engines/stock/markets/bonds/boards/{board}/securities/"),
        F.col("secid"),
        F.lit(".json?from="),
        day,
        F.lit("&till="),
        day,
        F.lit("&iss.meta=off"),
    )
    return ids.select("list_id", "pos", "secid", "load_date", url.alias("url"))
