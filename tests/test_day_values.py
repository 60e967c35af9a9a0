"""Loads open only the operational partitions they need; results equal those of a full read."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.operators import marts
from bondmart.plans import load
from bondmart.schema import DIM_COLUMNS, ODS_SCHEMA
from bondmart.sinks import dimension, fact, ods
from bondmart.sinks.day_values import day_values
from bondmart.sinks.storage import clear_day
from bondmart.sources.tables import read_table

from .conftest import bag, data_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    """Six load dates of operational rows, some of them for trading days of other dates."""
    rows = read_table(spark, data_dir("sf0.001"), "ods_bond")
    days = sorted(r[0] for r in rows.select("trade_session_date").distinct().collect())[:6]
    rows = rows.where(F.col("trade_session_date").isin(days))
    late = rows.where(F.col("trade_session_date") == days[4]).withColumn("tradedate", F.lit(days[1]))
    wh = load.Warehouse.under(str(tmp_path))
    ods.create(rows.union(late), wh.ods)
    dimension.commit(spark, read_table(spark, data_dir("sf0.001"), "dim_prior"), wh.dim)
    return wh, days


def make_unreadable(wh: load.Warehouse, days) -> None:
    """Overwrite those load dates' files with text, made up for the test; opening one then fails."""
    for day in days:
        for file in Path(wh.ods, f"trade_session_date={day}").glob("*.parquet"):
            file.write_text("not a table")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_fact_reload_opens_only_dates_with_that_day(spark, warehouse):
    wh, days = warehouse
    wanted = marts.fct_bond_day(ods.read_ods(spark, wh.ods).where(F.col("tradedate") == days[1])).collect()
    load.reload_fact_days(spark, wh, [days[0]])
    held = {r[0] for r in ods.read_ods(spark, wh.ods).where(F.col("tradedate") == days[1]).select("trade_session_date").distinct().collect()}
    assert days[4] in held and len(held) < len(days)
    make_unreadable(wh, set(days) - held)
    load.reload_fact_days(spark, wh, [days[1]])
    assert bag(fact.read_fact(spark, wh.fact).where(F.col("tradedate") == days[1]).collect()) == bag(wanted)


def test_upsert_reads_only_changed_dates(spark, warehouse):
    wh, days = warehouse
    load.upsert_dimension(spark, wh)
    table = ods.read_ods(spark, wh.ods)
    renamed = table.where(F.col("trade_session_date") == days[2]).withColumn("shortname", F.lit("renamed")).checkpoint()
    others = table.where(F.col("trade_session_date") != days[2]).checkpoint()
    wanted = marts.dim_upsert(dimension.read_current(spark, wh.dim), others.union(renamed)).collect()
    ods.replace_days(renamed, wh.ods)
    make_unreadable(wh, set(days) - {days[2]})
    load.upsert_dimension(spark, wh)
    found = dimension.read_current(spark, wh.dim).collect()
    assert bag(found) == bag(wanted)
    assert any(r["shortname"] == "renamed" for r in found)


def test_stored_values_are_not_shuffled_to_tell_which_are_current(spark, warehouse):
    wh, _ = warehouse
    values = day_values(spark, wh.ods, wh.trading_days, ["tradedate"])
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    wanted = ods.read_ods(spark, wh.ods).select("trade_session_date", "tradedate").distinct()
    assert bag(values.collect()) == bag(wanted.collect())


def test_upsert_reads_stored_attributes_once(spark, warehouse, monkeypatch):
    wh, _ = warehouse
    read = spark.sparkContext.accumulator(0)

    def counted(*of) -> DataFrame:
        values = day_values(*of)

        def passed(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        return values.mapInArrow(passed, values.schema)

    monkeypatch.setattr(load, "day_values", counted)
    load.upsert_dimension(spark, wh)
    assert read.value == day_values(spark, wh.ods, wh.bond_versions, DIM_COLUMNS).count()


def test_appended_and_cleared_dates_are_noticed(spark, warehouse):
    wh, days = warehouse
    load.reload_fact_days(spark, wh, days)
    more = ods.read_ods(spark, wh.ods).where(F.col("trade_session_date") == days[0]).withColumn("tradedate", F.lit(days[5])).checkpoint()
    ods.append(spark, more, wh.ods)
    clear_day(spark, wh.ods, "trade_session_date", days[1], ODS_SCHEMA)
    for _ in range(2):
        load.reload_fact_days(spark, wh, days)
        assert bag(fact.read_fact(spark, wh.fact).collect()) == bag(marts.fct_bond_day(ods.read_ods(spark, wh.ods)).collect())


def test_no_operational_rows(spark, tmp_path):
    wh = load.Warehouse.under(str(tmp_path))
    ods.create(read_table(spark, data_dir("sf0.001"), "ods_bond").where("false"), wh.ods)
    load.upsert_dimension(spark, wh)
    assert dimension.read_current(spark, wh.dim).count() == 0
    assert load.rows_of_trading_days(spark, wh, ["2024-08-15"]).count() == 0
