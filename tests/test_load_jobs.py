"""Load jobs on a small hand-built day: operational table, dimension upsert, fact reloads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bondmart.operators import conform, marts
from bondmart.plans import load
from bondmart.schema import DIM_SCHEMA, FACT_SCHEMA, RAW_SCHEMA
from bondmart.session import fresh_dir
from bondmart.sinks import dimension, fact, ods, raw_layer

DAY = dt.date(2025, 8, 4)
LATE = dt.date(2025, 8, 1)

# (SECID, TRADEDATE, FACEVALUE, NUMTRADES, VOLUME, VALUE, LOW, HIGH, CLOSE, YIELDCLOSE)
GOLDEN = [
    ("A", "2025-08-04", 1000, 2, 10, 9900, 98, 100, 99, 12),
    ("A", "2025-08-04", 1000, 3, 30, 30300, 99, 102, 101, 11),
    ("B", "2025-08-04", 1000, 1, 5, 4500, 89, 91, 90, 14),
    ("B", "2025-08-04", 500, None, None, None, None, None, None, None),
    (None, "2025-08-04", 1000, 1, 1, 950, 95, 95, 95, 10),
    ("C", None, 1000, 9, 9, 9000, 100, 100, 100, 9),
    ("D", "2025-08-01", 1000, 4, 2, 1940, 96, 98, 97, 13),
]


def dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.000001"))


def raw_rows(spark, rows=GOLDEN, day=DAY, **fields):
    out = []
    for secid, tradedate, face, trades, vol, value, low, high, close, yld in rows:
        rec = {f.name: None for f in RAW_SCHEMA.fields}
        rec.update(
            SECID=secid, TRADEDATE=tradedate, FACEVALUE=dec(face), NUMTRADES=trades,
            VOLUME=vol, VALUE=dec(value), LOW=dec(low), HIGH=dec(high), CLOSE=dec(close),
            YIELDCLOSE=dec(yld), extra={}, load_date=day,
        )
        rec.update(fields)
        out.append(tuple(rec[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture()
def wh(spark):
    w = load.Warehouse.under(fresh_dir(spark, "test-load"))
    raw_layer.write_raw(raw_rows(spark), w.raw)
    return w


def fact_of_day(spark, w, day):
    rows = fact.read_fact(spark, w.fact).where(F.col("tradedate") == F.lit(day)).collect()
    return {
        r["secid"]: (r["numtrades"], r["volume"], r["value"], r["low"], r["high"],
                     r["close_avg"], r["yieldclose_avg"])
        for r in rows
    }


GOLDEN_FACT = {
    "A": (5, 40, dec(40200), dec(98), dec(102), 100.0, 11.5),
    "B": (1, 5, dec(4500), dec(0), dec(91), 45.0, 7.0),
    "": (1, 1, dec(950), dec(95), dec(95), 95.0, 10.0),
}


def test_golden_day_loads_and_reloads(spark, wh):
    report = load.replace_days(spark, wh, [DAY])
    assert report.rows == 6
    assert report.fact_days == [LATE, DAY]
    load.reload_fact_days(spark, wh, [DAY])
    assert fact_of_day(spark, wh, DAY) == GOLDEN_FACT
    # reloading only the load day leaves the late row's trading day out of the fact
    assert fact_of_day(spark, wh, LATE) == {}


def test_backfill_reloads_late_row_days(spark, wh):
    load.backfill(spark, wh, DAY, DAY)
    assert fact_of_day(spark, wh, DAY) == GOLDEN_FACT
    assert set(fact_of_day(spark, wh, LATE)) == {"D"}
    before = sorted(fact.read_fact(spark, wh.fact).collect())
    load.backfill(spark, wh, DAY, DAY)
    assert sorted(fact.read_fact(spark, wh.fact).collect()) == before


def test_replace_is_idempotent_and_append_doubles(spark, wh):
    load.replace_days(spark, wh, [DAY])
    load.replace_days(spark, wh, [DAY])
    assert ods.read_ods(spark, wh.ods).count() == 6
    ods.append(spark, conform.ods_conform(raw_rows(spark)), wh.ods)
    doubled = ods.read_ods(spark, wh.ods)
    assert doubled.count() == 12
    got = {r["secid"]: r for r in marts.fct_bond_day(doubled).where(F.col("tradedate") == DAY).collect()}
    assert (got["A"]["numtrades"], got["A"]["volume"], got["A"]["value"]) == (10, 80, dec(80400))
    assert (got["A"]["low"], got["A"]["high"], got["A"]["close_avg"]) == (dec(98), dec(102), 100.0)


def test_append_needs_existing_target(spark):
    w = load.Warehouse.under(fresh_dir(spark, "test-missing"))
    with pytest.raises(FileNotFoundError):
        ods.append(spark, conform.ods_conform(raw_rows(spark)), w.ods)


def test_empty_day_is_reported_and_changes_nothing(spark, wh):
    report = load.replace_days(spark, wh, [dt.date(2025, 8, 5)])
    assert report.rows == 0 and report.empty_days == [dt.date(2025, 8, 5)]


def test_dimension_upsert(spark, wh):
    load.replace_days(spark, wh, [DAY])
    prior = spark.createDataFrame(
        [("A", "", None, dec(900), "", ""), ("Z", "", None, dec(1000), "", "")], DIM_SCHEMA
    )
    dimension.commit(spark, prior, wh.dim)
    load.upsert_dimension(spark, wh)
    got = sorted((r.secid, r.facevalue) for r in dimension.read_current(spark, wh.dim).collect())
    assert got == [("A", dec(1000)), ("B", dec(500)), ("B", dec(1000)), ("D", dec(1000)),
                   ("Z", dec(1000))]
    first = dimension.current_path(spark, wh.dim)
    load.upsert_dimension(spark, wh)
    assert dimension.current_path(spark, wh.dim) != first
    again = sorted((r.secid, r.facevalue) for r in dimension.read_current(spark, wh.dim).collect())
    assert again == got


def test_reload_of_a_day_without_rows_clears_only_that_day(spark, wh):
    load.replace_days(spark, wh, [DAY])
    stale = [
        (dt.date(2025, 8, 5), "A", 1, 1, dec(1), dec(1), dec(1), 1.0, 1.0),
        (dt.date(2025, 8, 6), "A", 2, 2, dec(2), dec(2), dec(2), 2.0, 2.0),
    ]
    fact.create(spark.createDataFrame(stale, FACT_SCHEMA), wh.fact)
    cleared = load.reload_fact_days(spark, wh, [dt.date(2025, 8, 5)])
    assert cleared == [dt.date(2025, 8, 5)]
    days = sorted(r.tradedate for r in fact.read_fact(spark, wh.fact).collect())
    assert days == [dt.date(2025, 8, 6)]


def test_malformed_date_fails_the_conform(spark):
    rows = raw_rows(spark, rows=GOLDEN[:1], MATDATE="2025")
    with pytest.raises(Exception, match="MATDATE"):
        conform.ods_conform(rows).collect()


def test_session_code_and_text_defaults(spark):
    rows = raw_rows(spark, rows=GOLDEN[:2]).withColumn(
        "TRADINGSESSION", F.when(F.col("NUMTRADES") == 2, F.lit("3"))
    )
    got = sorted(r.tradingsession for r in conform.ods_conform(rows).collect())
    assert got == ["", "3"]
    # made-up display name with Cyrillic letters and quotes
    name = "ОФЗ 'тест'"
    named = raw_rows(spark, rows=GOLDEN[:1], SHORTNAME=name)
    assert conform.ods_conform(named).collect()[0].shortname == name


def test_resolve_processing_date(spark):
    runs = spark.createDataFrame(
        [
            (1, "marts", "scheduled", dt.datetime(2024, 3, 1, 4, 0), None),
            (2, "marts", "manual", dt.datetime(2024, 3, 1, 4, 0), ""),
            (3, "marts", "manual", dt.datetime(2024, 3, 1, 4, 0), "2024-01-15"),
            (4, "ingest", "manual", dt.datetime(2024, 3, 1, 4, 0), "2024-01-15"),
        ],
        "run_id bigint, flow string, run_kind string, run_ts timestamp, target_date string",
    )
    got = {r: load.resolve_run_date(runs, r) for r in (1, 2, 3, 4)}
    assert got == {
        1: dt.date(2024, 2, 29),
        2: dt.date(2024, 2, 29),
        3: dt.date(2024, 1, 15),
        4: dt.date(2024, 2, 29),
    }


def test_dimension_upsert_collapses_repeats_on_both_sides(spark):
    mat = dt.date(2030, 1, 1)
    old = [
        ("A", "old name", mat, dec(1000), "SUR", "SUR"),
        ("X", "kept", None, dec(1000), "SUR", "SUR"),
        ("X", "kept", None, dec(1000), "SUR", "SUR"),
        (None, "no id", mat, dec(1000), "SUR", "SUR"),
        (None, "no id", mat, dec(1000), "SUR", "SUR"),
        ("", "empty id", mat, dec(1000), "SUR", "SUR"),
    ]
    dim = spark.createDataFrame(old, DIM_SCHEMA)
    ods_rows = conform.ods_conform(
        raw_rows(spark, [GOLDEN[0], GOLDEN[0], GOLDEN[1]], SHORTNAME="A bond", MATDATE="2030-01-01",
                 CURRENCYID="SUR", FACEUNIT="SUR")
    )
    got = sorted(
        (tuple("" if v is None else str(v) for v in r)
         for r in marts.dim_upsert(dim, ods_rows).collect())
    )
    assert got == [
        ("", "empty id", "2030-01-01", "1000.000000", "SUR", "SUR"),
        ("", "no id", "2030-01-01", "1000.000000", "SUR", "SUR"),
        ("A", "A bond", "2030-01-01", "1000.000000", "SUR", "SUR"),
        ("X", "kept", "", "1000.000000", "SUR", "SUR"),
    ]


def stored(spark, w):
    return [sorted(map(str, df.collect())) for df in (ods.read_ods(spark, w.ods), fact.read_fact(spark, w.fact))]


def test_rerun_after_a_stop_between_the_two_writes(spark, wh, monkeypatch):
    load.backfill(spark, wh, DAY, DAY)
    # The day lands again without its late row, so that row's trading day loses all its rows.
    raw_layer.write_raw(raw_rows(spark, GOLDEN[:-1]), wh.raw)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(load, "refresh_marts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load.backfill(spark, wh, DAY, DAY)
    assert set(fact_of_day(spark, wh, LATE)) == {"D"}
    load.backfill(spark, wh, DAY, DAY)
    assert fact_of_day(spark, wh, LATE) == {}
    assert fact_of_day(spark, wh, DAY) == GOLDEN_FACT
    before = stored(spark, wh)
    assert load.backfill(spark, wh, DAY, DAY).fact_days == [DAY]
    assert stored(spark, wh) == before


def test_day_without_any_trading_date_loses_its_rows(spark, wh):
    load.backfill(spark, wh, DAY, DAY)
    raw_layer.write_raw(raw_rows(spark, [r for r in GOLDEN if r[1] is None]), wh.raw)
    report = load.backfill(spark, wh, DAY, DAY)
    assert (report.rows, report.empty_days, report.cleared_fact_days) == (0, [], [LATE, DAY])
    assert stored(spark, wh) == [[], []]
