"""Values that the test tables do not hold: odd bodies, distressed yields, other time zones.

All bodies and quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bondmart.functions.columns import resolve_processing_date
from bondmart.functions.documents import table_block
from bondmart.operators import listing, responses
from bondmart.operators.reports import yield_curve
from bondmart.plans import ingest
from bondmart.schema import HIST_RESPONSES_SCHEMA

BODIES = {
    '{"a": 1}': True,
    '\n {"a": [1, {"b": 2}]}\r\n\t': True,
    "{}": True,
    '{"a": 1, "a": 2}': True,
    '{"a": "1, 2] x", "b": -0.5e+3}': True,
    '{"a": 01}': False,
    '{"a": 1.}': False,
    "{'a': 1}": False,
    '{"a": NaN}': False,
    '{"a": 1} {}': False,
    '{"a": 1}, {}': False,
    '{"a": 1} trailing': False,
    '{"a": 1}]': False,
    "{}] , [{}": False,
    '{"a": 1}}': False,
    '{"a": 1': False,
    "[1]": False,
    '"text"': False,
    "null": False,
    "": False,
    "<html></html>": False,
    None: False,
}


def test_one_complete_object(spark):
    rows = spark.createDataFrame([(body,) for body in BODIES], "body string")
    document = table_block(F.col("body"), "history")
    assert {r.body: r.good for r in rows.select("body", document.isNotNull().alias("good")).collect()} == BODIES


def history_response(spark, data: str, columns: str = '"VALUE", "NUMTRADES", "TRADINGSESSION", "NOTE"'):
    body = f'{{"history": {{"columns": [{columns}], "data": [{data}]}}}}'
    row = (1, 0, "A", "TQOB", dt.date(2024, 7, 1), "u", dt.datetime(2024, 7, 1), 200, body, None, 1)
    return spark.createDataFrame([row], HIST_RESPONSES_SCHEMA)


def test_cells_keep_their_text(spark):
    data = '[12345678.9, 7, 1.0, 2.50], [1.5e3, 1e2, 3, 1E-2], [null, 3.0, true, [1.50, "x"]], [99999999999999.999999, 1, "", "1.0"]'
    rows = responses.history_decode(history_response(spark, data)).orderBy("row_pos").collect()
    assert [r["VALUE"] for r in rows] == [Decimal("12345678.9"), Decimal(1500), None, Decimal("99999999999999.999999")]
    assert [r["NUMTRADES"] for r in rows] == [7, 100, 3, 1]
    assert [r["TRADINGSESSION"] for r in rows] == ["1.0", "3", "true", ""]
    assert [r["extra"]["NOTE"] for r in rows] == ["2.50", "1E-2", '[1.50,"x"]', "1.0"]


def test_numbers_that_do_not_fit_are_rejected(spark):
    data = "[123456789012345.5, 1, null, 0], [1, 1.7, null, 0], [1.23456789, 1, null, 0], [1, 9223372036854775808, null, 0], [1, 1, null, 0]"
    judged = responses.judged_entries(history_response(spark, data)).orderBy("row_pos").collect()
    assert [r["reason"] for r in judged] == ["unfit_number"] * 4 + [None]


def test_the_first_reason_counts(spark):
    """A response's own reason comes before those of its entries, and a wrong length before an unfit number."""
    row = history_response(spark, "[1.23456789, 1], [1.23456789, 1, null, 0], [], null, [1, 1, null, 0]").first()
    statuses = [200, 404, None]
    odd = [(1, 0, "A", "TQOB", row["load_date"], "u", row["fetched_at"], 200, body, None, 1) for body in (None, "", '{"history": 1}', "{}")]
    hist = spark.createDataFrame([row.asDict() | {"status": status} for status in statuses], HIST_RESPONSES_SCHEMA)
    judged = responses.judged_entries(hist.union(spark.createDataFrame(odd, HIST_RESPONSES_SCHEMA))).collect()
    assert sorted(((r["row_pos"], r["reason"]) for r in judged), key=str) == [
        (0, "row_length"), (1, "unfit_number"), (4, None),
        (None, "http_status"), (None, "invalid_json"), (None, "invalid_json"), (None, "transport"),
    ]


def test_entries_are_judged_by_compiled_code(spark, tmp_path, capsys):
    """The JVM never compiles a method of more than 8000 bytes, which then takes many times as long."""
    history_response(spark, "[1, 1, null, 0]").write.parquet(str(tmp_path / "hist"))
    responses.judged_entries(spark.read.parquet(str(tmp_path / "hist"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_unfit_numbers_reach_the_rejects_of_a_day(spark, tmp_path):
    day = dt.date(2024, 7, 1)
    listed = '{"securities": {"columns": ["N", "SECID"], "data": [[1.10, "A"], [12345678.9, 7]]}}'
    pages = spark.createDataFrame([(1, day, 0, 200, listed)], "list_id long, load_date date, start int, status int, body string")
    assert [r["cells"] for r in listing.securities_scan(pages).orderBy("pos").collect()] == [["1.10", "A"], ["12345678.9", "7"]]
    hist = history_response(spark, "[1.23456789, 1, null, 0], [1, 1, null, 0]")
    landed = ingest.ingest_days(pages, hist, [day], str(tmp_path / "raw"), str(tmp_path / "rejects"))
    assert landed.rows == 1
    rejects = spark.read.parquet(str(tmp_path / "rejects")).where("resp_id IS NOT NULL").collect()
    assert [(r["row_pos"], r["reason"]) for r in rejects] == [(0, "unfit_number")]


@pytest.mark.parametrize(
    ("values", "kind"),
    [("12345678901234567890", "BIGINT"), ("1, 2.0", "DOUBLE"), ("1, 1e2", "DOUBLE"), ("null", "VARCHAR"), ('1, "1"', "VARCHAR")],
)
def test_types_by_how_numbers_are_written(spark, values, kind):
    data = ", ".join(f"[{value}]" for value in values.split(", "))
    assert responses.schema_infer(history_response(spark, data, '"X"')).first()["type"] == kind


def test_distressed_yield(spark):
    day = dt.date(2024, 7, 1)
    rows = [(day, "A", 3, Decimal(10), Decimal(12000), dt.date(2026, 1, 1))]
    schema = "tradedate date, secid string, numtrades long, value decimal(20,6), yieldclose decimal(20,6), matdate date"
    assert yield_curve(spark.createDataFrame(rows, schema)).first().yield_weighted == 12000


@pytest.mark.parametrize("zone", ["UTC", "Europe/Moscow", "America/New_York"])
def test_day_before_in_any_time_zone(spark, zone):
    fired = spark.range(1).select(F.timestamp_seconds(F.lit(1_720_042_200)).alias("at"))  # 2024-07-03 21:30 UTC
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        day = resolve_processing_date(F.lit("ingest"), F.col("at"), F.lit(None).cast("string"))
        assert fired.select(day).first()[0] == dt.date(2024, 7, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
