"""Fetching history through an injected transport, storing once, decoding from storage."""

from __future__ import annotations

import datetime as dt
import functools
import json

import pytest
from pyspark.sql import functions as F

from bondmart.operators import listing, responses
from bondmart.plans.fetch import fetch_missing
from bondmart.schema import HIST_RESPONSES_SCHEMA, LIST_RESPONSES_SCHEMA
from bondmart.session import fresh_dir
from bondmart.sources import http
from bondmart.sources.tables import read_parquet

DAY = dt.date(2025, 8, 4)


class CannedTransport:
    """Made-up API for the test: one good bond, one server error, one timeout."""

    def get(self, url: str):
        if "/securities/A.json" in url:
            body = {"history": {"columns": ["BOARDID", "TRADEDATE", "SECID", "CLOSE"],
                                "data": [["TQOB", "2025-08-04", "A", 99.5]]}}
            return 200, json.dumps(body), None
        if "/securities/B.json" in url:
            return 500, "<html>error</html>", "HTTP 500"
        return None, None, "read timed out after 30 s"


def make_transport():
    return CannedTransport()


def test_fetch_store_and_decode(spark):
    body = json.dumps({"securities": {"columns": ["SECID"], "data": [["A"], ["B"], ["C"]]}})
    pages = spark.createDataFrame(
        [(1, DAY, 0, dt.datetime(2025, 8, 4, 7), "u", 200, body, None)], LIST_RESPONSES_SCHEMA
    )
    ids = listing.secid_extract(listing.securities_scan(pages))
    fetched = http.fetch_responses(listing.history_requests(ids), make_transport, concurrency=2)
    path = f"{fresh_dir(spark, 'test-fetch')}/hist"
    http.store_responses(fetched, path)
    stored = read_parquet(spark, path, "hist_responses")
    reasons = {r.secid: r.reason for r in responses.response_filter(stored)
               .join(stored.select("resp_id", "secid"), "resp_id").collect()}
    assert reasons == {"A": None, "B": "http_status", "C": "transport"}
    rows = responses.history_decode(stored).collect()
    assert [(r.SECID, str(r.CLOSE)) for r in rows] == [("A", "99.500000")]


def test_replay_serves_latest_attempt_per_url(spark):
    ids = spark.createDataFrame(
        [(1, 0, "A", DAY), (1, 1, "B", DAY), (1, 2, "A", DAY), (1, 3, "C", DAY)],
        "list_id bigint, pos int, secid string, load_date date",
    )
    reqs = listing.history_requests(ids)
    url = {r.secid: r.url for r in reqs.collect()}
    at = dt.datetime(2025, 8, 4, 7)
    # Made-up stored attempts: A failed once and then succeeded, B timed out, C was never fetched.
    stored = spark.createDataFrame(
        [
            (10, 0, "A", "TQOB", DAY, url["A"], at, 502, "<html/>", "HTTP 502", 1),
            (11, 0, "A", "TQOB", DAY, url["A"], at + dt.timedelta(minutes=1), 200, "{}", None, 1),
            (12, 1, "B", "TQOB", DAY, url["B"], at, None, None, "read timed out", 1),
        ],
        HIST_RESPONSES_SCHEMA,
    )
    got = http.replay_responses(reqs, stored)
    rows = sorted((r.pos, r.secid, r.status, r.body, r.error) for r in got.collect())
    assert rows == [
        (0, "A", 200, "{}", None),
        (1, "B", None, None, "read timed out"),
        (2, "A", 200, "{}", None),
        (3, "C", None, None, "not stored"),
    ]


def test_stopped_fetch_requests_only_what_is_missing(spark):
    ids = spark.createDataFrame(
        [(1, i, f"S{i}", DAY) for i in range(40)], "list_id bigint, pos int, secid string, load_date date"
    )
    requests = listing.history_requests(ids)
    store = f"{fresh_dir(spark, 'test-missing')}/hist"
    asked: list[set] = []

    def answer(stop_after: int, failing: set):
        """Made-up API that answers whole blocks and is stopped after some of them."""

        def fetch(due):
            if len(asked) == stop_after:
                raise ConnectionError("stopped")
            asked.append({r.pos for r in due.collect()})
            good = ~due.pos.isin(failing) if failing else F.lit(True)
            return due.select(
                "*", F.lit("TQOB").alias("boardid"), F.current_timestamp().alias("fetched_at"),
                F.when(good, 200).otherwise(503).alias("status"),
                F.lit('{"history": {"columns": ["SECID"], "data": []}}').alias("body"), F.lit(None).cast("string").alias("error"),
            )

        return fetch

    with pytest.raises(ConnectionError):
        fetch_missing(spark, requests, store, answer(2, set()), block_requests=10)
    done = set().union(*asked)
    assert 0 < len(done) < 40
    assert {r.pos for r in read_parquet(spark, store, "hist_responses").collect()} == done

    failing = {min(set(range(40)) - done)}
    asked.clear()
    assert fetch_missing(spark, requests, store, answer(99, failing), block_requests=10) == 40 - len(done)
    assert set().union(*asked) == set(range(40)) - done
    asked.clear()
    assert fetch_missing(spark, requests, store, answer(99, set()), block_requests=10) == 1
    assert asked == [failing]
    assert fetch_missing(spark, requests, store, answer(0, set())) == 0


def test_fetch_missing_through_a_transport(spark):
    ids = spark.createDataFrame(
        [(1, 0, "A", DAY), (1, 1, "B", DAY)], "list_id bigint, pos int, secid string, load_date date"
    )
    store = f"{fresh_dir(spark, 'test-transport')}/hist"
    fetch = functools.partial(http.fetch_responses, transport_factory=make_transport)
    requests = listing.history_requests(ids)
    assert [fetch_missing(spark, requests, store, fetch) for _ in range(2)] == [2, 1]
    attempts = read_parquet(spark, store, "hist_responses").groupBy("secid").count().collect()
    assert dict(map(tuple, attempts)) == {"A": 1, "B": 2}
