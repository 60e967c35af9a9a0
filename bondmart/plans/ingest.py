"""Ingest: stored list pages and history responses -> one landed raw day.

The plan mirrors a day's fetch: list the market, keep the first ``n`` ids
in list order, take each id's last history attempt, decode it by its own
header and land the rows. Rejected responses and wrong-length rows are kept
as a table of their own instead of being dropped silently.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondmart.functions.columns import in_days
from bondmart.operators import listing, responses
from bondmart.operators.quality import as_date
from bondmart.schema import RAW_COLUMNS
from bondmart.session import ensure_checkpoint_dir
from bondmart.sinks import raw_layer
from bondmart.sinks.storage import clear_day

log = logging.getLogger(__name__)

REJECTS_SCHEMA = (
    StructType().add("resp_id", "long").add("list_id", "long").add("pos", "integer").add("secid", "string")
    .add("load_date", "date").add("row_pos", "integer").add("reason", "string")
)


def chosen_responses(hist: DataFrame, selected: DataFrame) -> DataFrame:
    """The last attempt of every selected entry (matched on list_id and pos).

    Entries are selected and attempts compared on narrow columns; bodies are read last.
    """
    attempts = hist.select("list_id", "pos", "fetched_at", "resp_id")
    wanted = attempts.join(selected.select("list_id", "pos"), ["list_id", "pos"], "left_semi")
    return hist.join(responses.latest_attempts(wanted).select("resp_id"), "resp_id", "left_semi")


def fetch_stats(pages: DataFrame, hist: DataFrame, n: int | None = listing.DEFAULT_LIMIT) -> DataFrame:
    """Per load date: entries listed, valid ids, selected ids, requests with rows, rows."""
    scan = listing.securities_scan(pages)
    selected = listing.first_n_securities(listing.secid_extract(scan), n)
    chosen = responses.judged_responses(chosen_responses(hist, selected))
    decoded = chosen.select("list_id", "pos", responses.decoded_rows().alias("decoded_rows"))
    return day_stats(scan, selected, decoded)


def day_stats(scan: DataFrame, selected: DataFrame, decoded: DataFrame) -> DataFrame:
    """``fetch_stats`` from list entries, selected ids and (list_id, pos, decoded_rows)."""
    outcome = selected.join(decoded, ["list_id", "pos"], "left").groupBy("load_date").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("decoded_rows") > 0).alias("requests_with_rows"),
        F.sum("decoded_rows").cast("long").alias("total_rows"),
    )
    listed = scan.groupBy("load_date").agg(F.count(F.lit(1)).alias("listed"))
    valid = listing.secid_extract(scan).groupBy("load_date").agg(F.count(F.lit(1)).alias("valid_ids"))
    counts = ["valid_ids", "selected", "requests_with_rows", "total_rows"]
    return (
        listed.join(valid, "load_date", "left")
        .join(outcome, "load_date", "left")
        .select("load_date", "listed", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
    )


def rejects(scan: DataFrame, entries: DataFrame) -> DataFrame:
    """Listed entries without an id, rejected responses and rows of the wrong length, with reasons."""
    unlisted = listing.list_entry_rejects(scan)
    unusable = entries.where("reason IS NOT NULL")
    return unusable.unionByName(unlisted, allowMissingColumns=True).select(*REJECTS_SCHEMA.fieldNames())


def write_rejects(rows: DataFrame, path: str, days: list) -> None:
    """Replace the rejects of every day in ``days``, also where none are left."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path)
    found = {r[0] for r in rows.select("load_date").distinct().collect()}
    for day in days:
        if day not in found:
            clear_day(spark, path, "load_date", day, REJECTS_SCHEMA)


@dataclass
class IngestResult:
    days: list
    rows: int
    empty_days: list

    @property
    def empty(self) -> bool:
        return self.rows == 0


def ingest_days(
    pages: DataFrame,
    hist: DataFrame,
    days: list,
    raw_path: str,
    rejects_path: str | None = None,
    n: int | None = None,
    board: str = listing.DEFAULT_BOARD,
    log_stats: bool = True,
) -> IngestResult:
    """Ingest the given days in one job and land each as its raw partition.

    Per day: the first ``n`` valid listed ids (all when ``n`` is None), the
    last attempt of each, decoded and landed; each day's rejects replace
    that day's partition of ``rejects_path``. Lists and bodies are parsed once
    and rows, rejects and statistics taken from the stored result. Fails when a day has no successful list page. Days
    that decode to no rows are reported empty and their partitions are not
    touched.
    """
    wanted = sorted({as_date(d) for d in days})
    day_pages = pages.where(in_days("load_date", wanted))
    day_hist = hist.where(in_days("load_date", wanted))
    ensure_checkpoint_dir(pages.sparkSession)
    scan = listing.securities_scan(day_pages).checkpoint()
    listed = {r[0] for r in scan.select("load_date").distinct().collect()}
    unlisted = [d for d in wanted if d not in listed]
    if unlisted:
        raise RuntimeError(f"no successful security list for {unlisted}")
    selected = listing.first_n_securities(listing.secid_extract(scan), n)
    chosen = chosen_responses(day_hist.where(F.col("boardid") == F.lit(board)), selected)
    entries = responses.judged_entries(chosen).checkpoint()
    if rejects_path:
        write_rejects(rejects(scan, entries), rejects_path, wanted)
    good = entries.where("reason IS NULL")
    written = raw_layer.write_raw(responses.decode_entries(good).select(*RAW_COLUMNS), raw_path)
    if log_stats:
        decoded = good.groupBy("list_id", "pos").agg(F.count(F.lit(1)).alias("decoded_rows"))
        for s in day_stats(scan, selected, decoded).collect():
            log.info("fetch stats %s", s.asDict())
    empty = [d for d in wanted if d not in set(written.days)]
    for d in empty:
        log.warning("no history rows for %s; nothing landed", d)
    return IngestResult(days=wanted, rows=written.rows, empty_days=empty)


def daily_ingest(
    pages: DataFrame,
    hist: DataFrame,
    day,
    raw_path: str,
    rejects_path: str | None = None,
    n: int | None = None,
    board: str = listing.DEFAULT_BOARD,
) -> IngestResult:
    """Ingest one day and land it as the raw partition of ``day``."""
    return ingest_days(pages, hist, [day], raw_path, rejects_path, n, board)
