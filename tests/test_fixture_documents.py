"""Small list and history documents, including malformed ones, through the decoders."""

from __future__ import annotations

import datetime as dt
import json

from bondmart.operators import listing, responses
from bondmart.schema import HIST_RESPONSES_SCHEMA, LIST_RESPONSES_SCHEMA

DAY = dt.date(2025, 8, 4)


def pages(spark, *bodies, status=200):
    rows = [
        (i + 1, DAY, 0, dt.datetime(2025, 8, 4, 7), "u", status, b, None)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, LIST_RESPONSES_SCHEMA)


def hist(spark, rows):
    out = []
    for i, (secid, status, body) in enumerate(rows):
        out.append((i + 1, i, secid, "TQOB", DAY, "u", dt.datetime(2025, 8, 4, 7, i), status,
                    body, None, 100))
    return spark.createDataFrame(out, HIST_RESPONSES_SCHEMA)


LIST_BODY = json.dumps(
    {"securities": {"columns": ["BOARDID", "SECID"],
                    "data": [["TQOB", "B"], ["TQOB", None], [], ["TQOB"], ["TQOB", ""], None,
                             ["TQOB", "A"], ["TQCB", "B"]]}}
)


def test_list_ids_in_order_with_repeats(spark):
    scan = listing.securities_scan(pages(spark, LIST_BODY, "{}", "not json"))
    ids = listing.secid_extract(scan)
    assert sorted((r.pos, r.secid) for r in ids.collect()) == [(0, "B"), (6, "A"), (7, "B")]
    first = listing.first_n_securities(ids, 2)
    assert sorted((r.pos, r.secid) for r in first.collect()) == [(0, "B"), (6, "A")]
    rejects = {r.pos: r.reason for r in listing.list_entry_rejects(scan).collect()}
    assert rejects == {1: "null_id", 2: "empty_row", 3: "short_row", 4: "empty_id", 5: "null_row"}


def test_failed_list_gives_no_rows(spark):
    scan = listing.securities_scan(pages(spark, LIST_BODY, status=500))
    assert scan.count() == 0


HIST_BODY = json.dumps(
    {"history": {"columns": ["BOARDID", "TRADEDATE", "NUMTRADES", "CLOSE"],
                 "data": [["TQOB", "2025-08-04", None, 100], ["TQOB", "2025-08-04", 3, 99.5], []]}}
)


def test_history_without_secid_takes_the_requested_id(spark):
    df = hist(spark, [("A", 200, HIST_BODY)])
    rows = responses.history_decode(df).collect()
    assert [(r.SECID, r.NUMTRADES, str(r.CLOSE)) for r in sorted(rows, key=lambda r: r.row_pos)] == [
        ("A", None, "100.000000"), ("A", 3, "99.500000")
    ]
    types = {r.column: r.type for r in responses.schema_infer(df).collect()}
    assert types == {"BOARDID": "VARCHAR", "TRADEDATE": "VARCHAR", "NUMTRADES": "BIGINT",
                     "CLOSE": "DOUBLE"}


def test_header_order_does_not_matter(spark):
    cols = ["SECID", "CLOSE", "TRADEDATE", "OTHER"]
    row = ["X", 101.25, "2025-08-04", "note"]
    a = json.dumps({"history": {"columns": cols, "data": [row]}})
    b = json.dumps({"history": {"columns": cols[::-1], "data": [row[::-1]]}})
    got = responses.history_decode(hist(spark, [("X", 200, a), ("X", 200, b)])).collect()
    assert len(got) == 2
    assert {(r.SECID, str(r.CLOSE), r.TRADEDATE, tuple(r.extra.items())) for r in got} == {
        ("X", "101.250000", "2025-08-04", (("OTHER", "note"),))
    }


def test_secid_cell_null_stays_null(spark):
    body = json.dumps({"history": {"columns": ["SECID", "TRADEDATE"],
                                   "data": [[None, "2025-08-04"]]}})
    got = responses.secid_attach(hist(spark, [("Q", 200, body)])).collect()
    assert [(r.requested, r.secid) for r in got] == [("Q", None)]


def test_bad_responses_are_rejected_with_reasons(spark):
    df = hist(
        spark,
        [
            ("A", None, None),
            ("B", 404, "<html><body>error</body></html>"),
            ("C", 200, '{"history": {"columns": ["SECID"'),
            ("D", 200, "{}"),
            ("E", 200, json.dumps({"history": {"columns": ["SECID"], "data": []}})),
            ("F", 200, json.dumps({"history": {"columns": ["SECID", "X"],
                                               "data": [["F"], ["F", 1, 2], ["F", 1]]}})),
        ],
    )
    reasons = {r.resp_id: r.reason for r in responses.response_filter(df).collect()}
    assert reasons == {1: "transport", 2: "http_status", 3: "invalid_json", 4: None, 5: None, 6: None}
    bad = sorted((r.row_pos, r.n_cells) for r in responses.history_row_rejects(df).collect())
    assert bad == [(0, 1), (1, 3)]
    assert responses.history_decode(df).count() == 1
    outcomes = {
        (r.outcome, r.requests) for r in responses.request_outcomes(df).collect()
    }
    assert outcomes == {("transport", 1), ("http_status", 1), ("invalid_json", 1),
                        ("no_rows", 2), ("rows", 1)}


def test_repeated_unknown_header_name_keeps_first_cell(spark):
    body = json.dumps({"history": {"columns": ["SECID", "X", "CLOSE", "X"],
                                   "data": [["A", "first", 1, "second"]]}})
    got = responses.history_decode(hist(spark, [("A", 200, body)])).collect()
    assert [(r.SECID, dict(r.extra)) for r in got] == [("A", {"X": "first"})]
