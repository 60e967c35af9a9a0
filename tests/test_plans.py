"""Physical plans: filters and column pruning reach the scan, aggregates shuffle once, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bondmart.jobs import marts as mj
from bondmart.jobs import raw as rj
from bondmart.jobs import responses as resj
from bondmart.session import fresh_dir
from bondmart.sinks import raw_layer
from bondmart.sources.tables import raw_scan, read_table

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_daily_fact_reads_nine_columns_and_shuffles_once(spark, root):
    text = plan(mj.fct_bond_day(spark, root))
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(re.findall(r"(\w+):", read)) == sorted(
        ["tradedate", "secid", "numtrades", "volume", "value", "low", "high", "close",
         "yieldclose"]
    )
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "hashpartitioning(tradedate" in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_day_slice_filter_is_pushed_into_the_scan(spark, root):
    text = plan(mj.day_slice(spark, root))
    assert re.search(r"PushedFilters: \[.*EqualTo\(tradedate,2024-08-15\)", text)


def test_raw_day_read_prunes_partitions(spark, root):
    path = f"{fresh_dir(spark, 'plan-raw')}/raw"
    raw_layer.write_raw(read_table(spark, data_dir("sf0.001"), "raw_history"), path)
    text = plan(raw_scan(spark, path, "2024-10-01"))
    assert re.search(r"PartitionFilters: \[.*load_date.*2024-10-01", text)


def test_first_ids_use_a_group_limit_before_the_shuffle(spark, root):
    text = plan(resj.first_n_securities(spark, root))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "job",
    [rj.ods_conform, rj.raw_quality_by_day, mj.fact_drift, mj.dim_retain, resj.history_decode,
     resj.schema_infer, resj.fetch_stats, resj.history_for_securities, resj.request_outcomes],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_conform_has_no_shuffle(spark, root):
    assert "Exchange" not in plan(rj.ods_conform(spark, root))


def test_repeat_check_broadcasts_shared_fingerprints(spark, root):
    text = plan(rj.raw_quality_by_day(spark, root))
    assert "BroadcastExchange" in text
    assert "LeftSemi" in text


def scans(text: str) -> list[tuple[str, list[str]]]:
    """(location, read columns) of every Parquet scan in a formatted plan."""
    found = re.findall(r"Location: InMemoryFileIndex \[([^\]]*)\][^\n]*\n(?:[^\n]*\n)*?ReadSchema: "
                       r"struct<([^>]*)>", text)
    return [(loc, re.findall(r"(\w+):", cols)) for loc, cols in found]


def test_dimension_upsert_reads_six_columns_and_shuffles_built_rows_once(spark, root):
    from bondmart.operators.marts import dim_upsert
    from bondmart.schema import DIM_COLUMNS

    upsert = dim_upsert(read_table(spark, root, "dim_prior"), read_table(spark, root, "ods_bond"))
    text = plan(upsert)
    ods_reads = [cols for loc, cols in scans(text) if "ods_bond" in loc]
    assert ods_reads and all(set(cols) <= set(DIM_COLUMNS) for cols in ods_reads)
    six_key_exchanges = re.findall(r"hashpartitioning\(([^)]*), \d+\)", text)
    six_key_exchanges = [k for k in six_key_exchanges if k.count(",") == len(DIM_COLUMNS) - 1]
    assert len(six_key_exchanges) == 2


def test_fact_reload_pushes_range_and_days_into_the_scan(spark, root):
    import datetime as dt

    from bondmart.functions.columns import in_days
    from bondmart.operators.marts import fct_bond_day

    days = [dt.date(2024, 8, 12), dt.date(2024, 8, 15)]
    ods = read_table(spark, root, "ods_bond")
    text = plan(fct_bond_day(ods.where(in_days("tradedate", days))))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", text).group(1)
    assert "GreaterThanOrEqual(tradedate,2024-08-12)" in pushed
    assert "LessThanOrEqual(tradedate,2024-08-15)" in pushed
    assert "In(tradedate" in pushed


def test_history_join_keys_on_id_and_day(spark, root):
    text = plan(resj.history_for_securities(spark, root))
    keys = re.findall(r"Left keys \[2\]: \[([^\]]*)\]", text)
    assert keys and all("_secid" in k and "_day" in k for k in keys)
