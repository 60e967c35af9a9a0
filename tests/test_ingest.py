"""Ingesting a small made-up day, then the same day again after its failed request was repeated."""

from __future__ import annotations

import datetime as dt
import json

from bondmart.plans import ingest
from bondmart.schema import HIST_RESPONSES_SCHEMA, LIST_RESPONSES_SCHEMA
from bondmart.session import fresh_dir

DAY = dt.date(2025, 8, 4)
AT = dt.datetime(2025, 8, 4, 7)


def pages(spark, entries):
    body = json.dumps({"securities": {"columns": ["SECID"], "data": entries}})
    return spark.createDataFrame([(1, DAY, 0, AT, "u", 200, body, None)], LIST_RESPONSES_SCHEMA)


def attempt(resp_id, pos, secid, minute, status, data=None):
    body = json.dumps({"history": {"columns": ["SECID", "CLOSE"], "data": data}})
    return (resp_id, pos, secid, "TQOB", DAY, secid, AT + dt.timedelta(minutes=minute), status, body, None, 1)


def test_rejects_follow_the_last_attempt(spark):
    root = fresh_dir(spark, "test-ingest")
    first = [
        attempt(10, 0, "A", 0, 200, [["A", 99.5], [], None, ["A"], ["A", 98]]),
        attempt(11, 1, "B", 0, 502),
        attempt(12, 3, "D", 0, 200, []),
    ]

    def land(listed, attempts):
        hist = spark.createDataFrame(attempts, HIST_RESPONSES_SCHEMA)
        result = ingest.daily_ingest(pages(spark, listed), hist, DAY, f"{root}/raw", f"{root}/rejects")
        rejects = spark.read.parquet(f"{root}/rejects").collect()
        closes = [(r.SECID, float(r.CLOSE)) for r in spark.read.parquet(f"{root}/raw").collect()]
        return result.rows, sorted(closes), {(r.resp_id, r.pos, r.row_pos, r.reason) for r in rejects}

    rows, closes, rejects = land([["A"], ["B"], [None], ["D"]], first)
    assert (rows, closes) == (2, [("A", 98.0), ("A", 99.5)])
    assert rejects == {(10, 0, 3, "row_length"), (11, 1, None, "http_status"), (None, 2, None, "null_id")}

    repeated = [attempt(13, 0, "A", 5, 200, [["A", 97]]), attempt(14, 1, "B", 5, 200, [["B", 90]])]
    rows, closes, rejects = land([["A"], ["B"]], first + repeated)
    assert (rows, closes, rejects) == (2, [("A", 97.0), ("B", 90.0)], set())


def test_attempts_are_compared_without_their_bodies(spark):
    hist = spark.createDataFrame([attempt(10, 0, "A", 0, 200, [])], HIST_RESPONSES_SCHEMA)
    selected = spark.createDataFrame([(1, 0)], "list_id bigint, pos int")
    plan = ingest.chosen_responses(hist, selected)._jdf.queryExecution().optimizedPlan().toString()
    comparison = plan[plan.index("Aggregate"):]
    assert "Join LeftSemi" in comparison
    projected = comparison[comparison.index("Project"):].splitlines()[0]
    assert "body" not in projected and "fetched_at" in projected
