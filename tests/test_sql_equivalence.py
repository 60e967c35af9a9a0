"""Each read-only job equals its plain-SQL statement, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bondmart.jobs import marts as mj
from bondmart.jobs import raw as rj
from bondmart.jobs import responses as lj

from .conftest import assert_same_rows

CASES = [
    ("ods_conform", rj.ods_conform, rj.CONFORMED_ROWS_SQL),
    ("require_tradedate", rj.require_tradedate, rj.REQUIRED_TRADEDATE_SQL),
    ("default_strings", rj.default_strings, rj.DEFAULT_STRINGS_SQL),
    ("default_numbers", rj.default_numbers, rj.DEFAULT_NUMBERS_SQL),
    ("cast_dates", rj.cast_dates, rj.CAST_DATES_SQL),
    ("stamp_load_date", rj.stamp_load_date, rj.STAMPED_ROWS_SQL),
    ("raw_to_fact", rj.raw_to_fact, rj.RAW_FACT_SQL),
    ("raw_scan", rj.raw_scan, rj.RAW_DAY_SQL),
    ("history_scope", rj.history_scope, rj.SCOPED_HISTORY_SQL),
    ("raw_count_gate", rj.raw_count_gate, rj.RAW_COUNT_GATE_SQL),
    ("late_row_days", rj.late_row_days, rj.LATE_ROW_DAYS_SQL),
    ("raw_quality_by_day", rj.raw_quality_by_day, rj.RAW_QUALITY_SQL),
    ("unknown_field_profile", rj.unknown_field_profile, rj.UNKNOWN_FIELD_PROFILE_SQL),
    ("fct_bond_day", mj.fct_bond_day, mj.DAILY_FACT_SQL),
    ("day_slice", mj.day_slice, mj.DAY_SLICE_SQL),
    ("require_secid", mj.require_secid, mj.VALID_ID_ROWS_SQL),
    ("distinct_secids", mj.distinct_secids, mj.DISTINCT_SECIDS_SQL),
    ("dim_bond", mj.dim_bond, mj.DIM_BOND_SQL),
    ("dim_retain", mj.dim_retain, mj.DIM_RETAIN_SQL),
    ("load_audit", mj.load_audit, mj.LOAD_AUDIT_SQL),
    ("repeated_loads", mj.repeated_loads, mj.REPEATED_LOADS_SQL),
    ("ods_late_fact_days", mj.ods_late_fact_days, mj.ODS_LATE_FACT_DAYS_SQL),
    ("market_day_totals", mj.market_day_totals, mj.MARKET_DAY_TOTALS_SQL),
    ("dim_id_conflicts", mj.dim_id_conflicts, mj.DIM_ID_CONFLICTS_SQL),
    ("fact_drift", mj.fact_drift, mj.FACT_DRIFT_SQL),
    ("fact_orphans", mj.fact_orphans, mj.FACT_ORPHANS_SQL),
    ("fact_with_dim", mj.fact_with_dim, mj.FACT_WITH_DIM_SQL),
    ("resolve_target_date", mj.resolve_target_date, mj.RESOLVED_DATES_SQL),
    ("top_turnover_bonds", mj.top_turnover_bonds, mj.TOP_TURNOVER_SQL),
    ("yield_curve", mj.yield_curve, mj.YIELD_CURVE_SQL),
    ("fact_with_valid_dim", mj.fact_with_valid_dim, mj.FACT_WITH_VALID_DIM_SQL),
    ("dim_history", mj.dim_history, mj.DIM_HISTORY_SQL),
    ("monthly_prices", mj.monthly_prices, mj.MONTHLY_PRICES_SQL),
    ("load_reconciliation", mj.load_reconciliation, mj.LOAD_RECONCILIATION_SQL),
    ("history_gaps", mj.history_gaps, mj.HISTORY_GAPS_SQL),
    ("valuation_prices", mj.valuation_prices, mj.VALUATION_PRICES_SQL),
    ("history_refetch_requests", lj.history_refetch_requests, lj.REFETCH_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, job, sql, scale):
    from .conftest import data_dir

    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_repeat_profile_compares_whole_rows(spark):
    from bondmart.operators import quality

    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, None, "x"), (2, None, "x"), (2, None, None), (None, "a", "a")]
    profile = quality.row_profile(spark.createDataFrame(rows, "day int, a string, b string"), "day")
    assert {(r.day, r.rows, r.distinct_rows) for r in profile.collect()} >= {(1, 3, 2), (2, 3, 2)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approx_distinct_secids_within_five_percent(spark, scale):
    from .conftest import data_dir, duck

    root = data_dir(scale)
    got = {r.tradedate: r.bonds for r in mj.approx_distinct_secids(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(
        "SELECT tradedate, count(DISTINCT secid) FROM ods_bond WHERE secid <> '' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
