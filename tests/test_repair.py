"""Repairing loads: only the dates concerned are rewritten, and a second run finds nothing to do."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bondmart.operators.conform import ods_conform
from bondmart.operators.marts import fct_bond_day
from bondmart.plans import load
from bondmart.sinks import dimension, ods, raw_layer
from bondmart.sources.tables import read_table

from .conftest import bag, data_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    """Five loaded dates: the second was loaded twice, the third once and a half, the fourth corrected since."""
    raw = read_table(spark, data_dir("sf0.001"), "raw_loaded")
    days = sorted(r[0] for r in raw.select("load_date").distinct().collect())[:5]
    raw = raw.where(F.col("load_date").isin(days))
    wh = load.Warehouse.under(str(tmp_path))
    raw_layer.write_raw(raw, wh.raw)
    rows, day = ods_conform(raw), F.col("trade_session_date")
    again = rows.where(day == days[1]).union(rows.where((day == days[2]) & (F.crc32("secid") % 2 == 0)))
    old = rows.withColumn("value", F.when(day == days[3], F.col("value") + 1).otherwise(F.col("value")).cast("decimal(20,6)"))
    ods.create(old.union(again), wh.ods)
    dimension.commit(spark, read_table(spark, data_dir("sf0.001"), "dim_prior"), wh.dim)
    return wh, rows.checkpoint(), days


def changed_at(wh: load.Warehouse) -> dict[str, set[str]]:
    return {p.name: {f.name for f in p.iterdir()} for p in Path(wh.ods).glob("trade_session_date=*")}


def test_repeated_loads_become_one_copy(spark, warehouse):
    wh, rows, days = warehouse
    before = changed_at(wh)
    load.repair_repeated_loads(spark, wh)
    after = changed_at(wh)
    assert {name[-10:] for name in before if before[name] != after[name]} == {str(d) for d in days[1:3]}
    fixed = rows.where(F.col("trade_session_date") != days[3])
    stored = ods.read_ods(spark, wh.ods)
    assert bag(stored.where(F.col("trade_session_date") != days[3]).collect()) == bag(fixed.collect())
    load.repair_repeated_loads(spark, wh)
    assert changed_at(wh) == after


def test_corrected_days_list_what_changes(spark, warehouse):
    wh, rows, days = warehouse
    old = {(r["tradedate"], r["secid"]): r for r in fct_bond_day(ods.read_ods(spark, wh.ods)).collect()}
    changes = load.reload_corrected_days(spark, wh).collect()
    assert bag(ods.read_ods(spark, wh.ods).collect()) == bag(rows.collect())
    new = {(r["tradedate"], r["secid"]): r for r in fct_bond_day(rows).collect()}
    assert {(r["tradedate"], r["secid"]) for r in changes} == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert all(r["before_value"] == old[r["tradedate"], r["secid"]]["value"] for r in changes)
    after = changed_at(wh)
    assert load.reload_corrected_days(spark, wh).collect() == []
    assert changed_at(wh) == after
