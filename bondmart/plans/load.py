"""Load jobs: raw layer -> operational table -> marts.

Every job takes its dates as parameters and touches only those days'
partitions, so one day, a backfill of a thousand days and a streaming
micro-batch all run the same plan. Only lists of dates are collected to the
driver; rows never are.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.functions.columns import in_days, resolve_processing_date, strict_date
from bondmart.operators import conform, listing, marts, quality, repair
from bondmart.plans import ingest
from bondmart.schema import DATED_DIM_SCHEMA, DIM_COLUMNS, ODS_SCHEMA
from bondmart.session import ensure_checkpoint_dir
from bondmart.sinks import dimension, fact, ods, touched
from bondmart.sinks.day_values import day_values
from bondmart.sinks.storage import clear_day, exists
from bondmart.sources.tables import raw_scan, read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the tables one pipeline reads and maintains.

    ``under(root)`` lays them out in one shared folder; any path can be
    pointed elsewhere, e.g. to read an existing raw layer in place.
    """

    raw: str
    ods: str
    dim: str
    fact: str
    rejects: str
    checkpoints: str

    @property
    def touched_days(self) -> str:
        """The log of trading days that a load changed and the fact may not reflect yet."""
        return f"{self.checkpoints}/touched_days"

    @property
    def trading_days(self) -> str:
        """The trading days of each load date, which say where to look for a day's rows."""
        return f"{self.checkpoints}/trading_days"

    @property
    def bond_versions(self) -> str:
        """The bond attributes found on each load date."""
        return f"{self.checkpoints}/bond_versions"

    @classmethod
    def under(cls, root: str, **paths: str) -> "Warehouse":
        root = root.rstrip("/")
        layout = {
            "raw": f"{root}/raw_history",
            "ods": f"{root}/ods_bond",
            "dim": f"{root}/dim_bond",
            "fact": f"{root}/fct_bond_day",
            "rejects": f"{root}/rejects",
            "checkpoints": f"{root}/_checkpoints",
        }
        layout.update(paths)
        return cls(**layout)


@dataclass
class LoadReport:
    """What a load did: rows written, days reported empty, fact days reloaded."""

    rows: int = 0
    empty_days: list = field(default_factory=list)
    fact_days: list = field(default_factory=list)
    cleared_fact_days: list = field(default_factory=list)


def _dates(df: DataFrame, column: str) -> list[dt.date]:
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _trade_days(rows: DataFrame) -> dict[dt.date, set[dt.date]]:
    """The trading days of each load date that has rows, also where none of them has a trading day."""
    per_day = rows.groupBy("trade_session_date").agg(F.collect_set("tradedate"))
    return {r[0]: set(r[1]) for r in per_day.collect()}


def read_raw(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_parquet(spark, wh.raw, "raw_history")


def ods_load(spark: SparkSession, wh: Warehouse, day) -> LoadReport:
    """Gate on the raw count, conform the day, append it, and log the load audit."""
    raw = read_raw(spark, wh)
    gate = quality.raw_count_gate(raw, day, day).collect()[0]
    if not gate["loadable"]:
        log.warning("no raw rows for %s; operational table unchanged", day)
        return LoadReport(empty_days=[gate["load_date"]])
    rows = conform.ods_conform(raw_scan(spark, wh.raw, day))
    written = ods.append(spark, rows, wh.ods).rows
    audit = quality.load_audit(marts.day_slice(ods.read_ods(spark, wh.ods), "trade_session_date", day))
    for r in audit.collect():
        log.info("operational rows for %s: %s", r["trade_session_date"], r["rows"])
    return LoadReport(rows=written)


def replace_days(spark: SparkSession, wh: Warehouse, days) -> LoadReport:
    """Replace the operational rows of every given landing day that has raw rows.

    Days without raw rows are reported and left unchanged; a day whose raw
    rows all lack a trading date ends up without operational rows. All days
    are conformed and written in one job. ``fact_days`` lists the trading
    days of the removed and the added rows: the fact days this load touches.
    They are logged before anything changes, so a refresh after an
    interrupted load still reloads them.
    """
    wanted = sorted({quality.as_date(d) for d in days})
    if not wanted:
        return LoadReport()
    raw = read_raw(spark, wh).where(in_days("load_date", wanted))
    dated = raw.select(F.col("load_date").alias("trade_session_date"), strict_date("TRADEDATE").alias("tradedate"))
    added, removed = _trade_days(dated), {}
    landed = sorted(added)
    empty = [d for d in wanted if d not in landed]
    for d in empty:
        log.info("no raw rows for %s; nothing loaded", d)
    if not landed:
        return LoadReport(empty_days=empty)
    if exists(spark, wh.ods):
        removed = _trade_days(ods.read_ods(spark, wh.ods).where(in_days("trade_session_date", landed)))
    fact_days = set().union(*added.values(), *removed.values())
    touched.note(spark, wh.touched_days, fact_days)
    written = ods.replace_days(conform.ods_conform(raw), wh.ods)
    for d in landed:
        if not added[d]:
            clear_day(spark, wh.ods, "trade_session_date", d, ODS_SCHEMA)
    return LoadReport(rows=written.rows, empty_days=empty, fact_days=sorted(fact_days))


def replace_load_days(spark: SparkSession, wh: Warehouse, start, end) -> LoadReport:
    """``replace_days`` for every calendar day of [start, end]."""
    return replace_days(spark, wh, calendar(start, end))


def calendar(start, end) -> list[dt.date]:
    lo, hi = quality.as_date(start), quality.as_date(end)
    if lo > hi:
        raise ValueError(f"empty date range: {lo} > {hi}")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def refresh_marts(spark: SparkSession, wh: Warehouse, report: LoadReport) -> LoadReport:
    """Upsert the dimension and reload the fact days that this load or an interrupted one touched."""
    upsert_dimension(spark, wh)
    waiting = touched.waiting(spark, wh.touched_days)
    report.fact_days = sorted(set(report.fact_days).union(*waiting.values()))
    report.cleared_fact_days = reload_fact_days(spark, wh, report.fact_days)
    touched.done(spark, wh.touched_days, waiting)
    return report


def upsert_dimension(spark: SparkSession, wh: Warehouse) -> str:
    """Replace every dimension row of an id found in the operational table; keep the rest.

    Of the operational table only load dates that changed since the last upsert are read.
    """
    current = dimension.read_current(spark, wh.dim)
    # Both the ids to replace and the new rows come from these, of which there is one for each bond version.
    versions = marts.dim_bond(day_values(spark, wh.ods, wh.bond_versions, DIM_COLUMNS)).persist()
    try:
        return dimension.commit(spark, marts.dim_upsert(current, versions), wh.dim)
    finally:
        versions.unpersist()


def update_dated_dimension(spark: SparkSession, raw: DataFrame, dim_root: str) -> str:
    """Bring the dated dimension at ``dim_root`` up to date with newly landed rows.

    Late rows, for trading days before the first landing day, change nothing. The new
    dimension is a snapshot that becomes current once written, so a stopped run can be repeated.
    """
    first = raw.agg(F.min("load_date")).first()[0]
    fresh = marts.dim_history(conform.ods_conform(raw).where(F.col("tradedate") >= F.lit(first)))
    versions = dimension.read_current(spark, dim_root, DATED_DIM_SCHEMA)
    return dimension.commit(spark, marts.update_history(versions, fresh), dim_root, DATED_DIM_SCHEMA)


def rows_of_trading_days(spark: SparkSession, wh: Warehouse, days) -> DataFrame:
    """The operational rows of the given trading days, read only from the load dates that hold any."""
    wanted = in_days("tradedate", sorted({quality.as_date(d) for d in days}))
    held = _dates(day_values(spark, wh.ods, wh.trading_days, ["tradedate"]).where(wanted), "trade_session_date")
    return ods.read_ods(spark, wh.ods).where(in_days("trade_session_date", held) & wanted if held else F.lit(False))


def reload_fact_days(spark: SparkSession, wh: Warehouse, days) -> list:
    """Recompute the fact for the given trading days; returns the days left empty."""
    if not days:
        return []
    return fact.reload_days(spark, rows_of_trading_days(spark, wh, days), wh.fact, days)


def reload_fact_range(spark: SparkSession, wh: Warehouse, start, end) -> list:
    """Recompute every trading day in [start, end], clearing days without operational rows."""
    return reload_fact_days(spark, wh, calendar(start, end))


def ods_replace_day(spark: SparkSession, wh: Warehouse, day) -> LoadReport:
    """Replace one load date's operational rows with its conformed raw rows (idempotent)."""
    return replace_load_days(spark, wh, day, day)


def backfill(spark: SparkSession, wh: Warehouse, start, end) -> LoadReport:
    """Load every landing day of [start, end] from the raw layer, then refresh both marts.

    One multi-day job rather than a loop over days: all loadable days are
    conformed and overwritten in a single write, the dimension is upserted
    once, and every trading day of an added or removed row is reloaded.
    """
    report = replace_load_days(spark, wh, start, end)
    if report.rows == 0 and not report.fact_days:
        return report
    return refresh_marts(spark, wh, report)


def daily_load(
    spark: SparkSession,
    pages: DataFrame,
    hist: DataFrame,
    wh: Warehouse,
    day,
    n: int | None = None,
    board: str = listing.DEFAULT_BOARD,
) -> LoadReport:
    """One day end to end: ingest and land, replace its operational rows, refresh the marts."""
    landed = ingest.daily_ingest(pages, hist, day, wh.raw, wh.rejects, n, board)
    if landed.empty:
        return LoadReport(empty_days=[quality.as_date(day)])
    report = replace_days(spark, wh, [day])
    report.fact_days = sorted(set(report.fact_days) | {quality.as_date(day)})
    return refresh_marts(spark, wh, report)


def _days_where(spark: SparkSession, wh: Warehouse, condition: str) -> list[dt.date]:
    """The load dates for which ``condition`` holds, logged with their row counts."""
    found = repair.compared_days(read_raw(spark, wh), ods.read_ods(spark, wh.ods)).where(condition).collect()
    for r in found:
        log.info("load date %s (%s): %s raw rows, %s operational rows", r[0], condition, r["raw_rows"], r["ods_rows"])
    return sorted(r[0] for r in found)


def repair_repeated_loads(spark: SparkSession, wh: Warehouse) -> LoadReport:
    """Replace every load date that was appended more than once by one copy of its conformed raw rows.

    Only those dates' partitions are rewritten, so a second run writes nothing. The trading
    days touched are logged, and the next refresh of the marts reloads them.
    """
    return replace_days(spark, wh, _days_where(spark, wh, "repeated"))


def reload_corrected_days(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Reload every load date that no longer matches its raw rows, and refresh both marts.

    Returns each figure of the daily fact that this changes, before and after. The old rows of
    the trading days concerned are kept aside first, as the load overwrites them.
    """
    days = _days_where(spark, wh, "differs")
    if not days:
        nothing = ods.read_ods(spark, wh.ods).where(F.lit(False))
        return repair.changed_figures(nothing, nothing)
    old = ods.read_ods(spark, wh.ods)
    fresh = conform.ods_conform(read_raw(spark, wh).where(in_days("load_date", days)))
    changed = old.where(in_days("trade_session_date", days)).select("tradedate").union(fresh.select("tradedate"))
    trading = _dates(changed, "tradedate")
    ensure_checkpoint_dir(spark)
    before = rows_of_trading_days(spark, wh, trading).checkpoint()
    refresh_marts(spark, wh, replace_days(spark, wh, days))
    return repair.changed_figures(before, rows_of_trading_days(spark, wh, trading))


def resolve_run_date(runs: DataFrame, run_id: int) -> dt.date:
    """The processing day of one run request."""
    row = (
        runs.where(F.col("run_id") == F.lit(run_id))
        .select(resolve_processing_date(runs["flow"], runs["run_ts"], runs["target_date"]))
        .collect()
    )
    if not row:
        raise KeyError(f"no run request {run_id}")
    return row[0][0]


def marts_run(spark: SparkSession, runs: DataFrame, wh: Warehouse, run_id: int) -> dt.date:
    """Refresh both marts for a run: upsert the dimension, reload the run's day of the fact."""
    day = resolve_run_date(runs, run_id)
    upsert_dimension(spark, wh)
    reload_fact_days(spark, wh, [day])
    return day
