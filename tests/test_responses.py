"""The list and response decoders against a plain-Python decoder of the same documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from bondmart.jobs import responses as rj
from bondmart.schema import FIELD_NAMES, HISTORY_FIELDS

from .conftest import assert_same_rows, bag, data_dir

SCALES = ["sf0.01", "odd"]


def rows_of(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parsed_object(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def reason_of(r) -> str | None:
    if r["status"] is None:
        return "transport"
    if not 200 <= r["status"] <= 299:
        return "http_status"
    if parsed_object(r["body"]) is None:
        return "invalid_json"
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def as_number(v, kind):
    if v is None or isinstance(v, (str, bool)):
        return None
    if kind == "count":
        return int(v)
    return Decimal(v).quantize(Decimal("0.000001"))


def decode_python(root: str) -> list[tuple]:
    out = []
    for r in rows_of(root, "hist_responses"):
        if reason_of(r) is not None:
            continue
        block = parsed_object(r["body"]).get("history") or {}
        cols = block.get("columns") or []
        for i, row in enumerate(block.get("data") or []):
            if not row or len(row) != len(cols):
                continue
            cells = dict(zip(cols, row))
            fields = []
            for name, kind in HISTORY_FIELDS:
                v = cells.get(name)
                if name == "SECID":
                    fields.append(as_text(v) if "SECID" in cols else r["secid"])
                elif kind in ("count", "price"):
                    fields.append(as_number(v, kind))
                else:
                    fields.append(as_text(v))
            extra = {k: as_text(v) for k, v in cells.items() if k not in FIELD_NAMES}
            out.append((r["resp_id"], i, *fields, extra, r["load_date"]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_history_decode_matches_python(spark, scale):
    root = data_dir(scale)
    got = rj.history_decode(spark, root).collect()
    assert bag(got) == bag(decode_python(root))


@pytest.mark.parametrize("scale", SCALES)
def test_response_filter_matches_python(spark, scale):
    root = data_dir(scale)
    got = rj.response_filter(spark, root).collect()
    want = [
        (r["resp_id"], reason_of(r) is None, reason_of(r)) for r in rows_of(root, "hist_responses")
    ]
    assert bag(got) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_entries_and_rejects_match_python(spark, scale):
    root = data_dir(scale)
    kept, rejected = [], []
    for r in rows_of(root, "hist_responses"):
        if reason_of(r) is not None:
            continue
        block = parsed_object(r["body"]).get("history") or {}
        cols = block.get("columns") or []
        for i, row in enumerate(block.get("data") or []):
            if row:
                kept.append((r["resp_id"], i, len(row)))
                if len(row) != len(cols):
                    rejected.append(
                        (r["resp_id"], i, len(row), len(cols), r["load_date"], r["secid"])
                    )
    assert bag(rj.drop_empty_rows(spark, root).collect()) == bag(kept)
    assert bag(rj.history_row_rejects(spark, root).collect()) == bag(rejected)


def latest_python(root: str) -> dict:
    latest = {}
    for r in rows_of(root, "hist_responses"):
        key = (r["list_id"], r["pos"])
        if key not in latest or (r["fetched_at"], r["resp_id"]) > (
            latest[key]["fetched_at"],
            latest[key]["resp_id"],
        ):
            latest[key] = r
    return latest


@pytest.mark.parametrize("scale", SCALES)
def test_request_outcomes_match_python(spark, scale):
    root = data_dir(scale)
    decoded = Counter(row[0] for row in decode_python(root))
    counts = Counter()
    for r in latest_python(root).values():
        outcome = reason_of(r) or ("rows" if decoded[r["resp_id"]] else "no_rows")
        counts[(r["load_date"], outcome)] += 1
    want = [(d, o, n) for (d, o), n in counts.items()]
    assert bag(rj.request_outcomes(spark, root).collect()) == bag(want)


def type_rank(v) -> int | None:
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return 3
    return 1 if isinstance(v, int) else 2


@pytest.mark.parametrize("scale", SCALES)
def test_schema_infer_matches_python(spark, scale):
    root = data_dir(scale)
    ranks: dict[str, int | None] = {}
    for r in rows_of(root, "hist_responses"):
        if reason_of(r) is not None:
            continue
        block = parsed_object(r["body"]).get("history") or {}
        cols = block.get("columns") or []
        for row in block.get("data") or []:
            if not row or len(row) != len(cols):
                continue
            for k, v in zip(cols, row):
                rank = type_rank(v)
                prev = ranks.get(k)
                ranks[k] = rank if prev is None else (prev if rank is None else max(prev, rank))
    names = {1: "BIGINT", 2: "DOUBLE", 3: "VARCHAR", None: "VARCHAR"}
    want = [(k, names[v]) for k, v in ranks.items()]
    assert bag(rj.schema_infer(spark, root).collect()) == bag(want)


def listed_python(root: str) -> list[tuple]:
    out = []
    for r in rows_of(root, "list_responses"):
        if r["status"] != 200:
            continue
        doc = parsed_object(r["body"])
        block = doc.get("securities") if doc else None
        if not isinstance(block, dict) or block.get("columns") is None or block.get("data") is None:
            continue
        for i, cells in enumerate(block["data"]):
            out.append((r["list_id"], r["load_date"], r["start"] + i, block["columns"], cells))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_secid_extract_and_rejects_match_python(spark, scale):
    root = data_dir(scale)
    ids, rejects = [], []
    for list_id, day, pos, cols, cells in listed_python(root):
        slot = cols.index("SECID")
        if cells is None:
            reason = "null_row"
        elif len(cells) == 0:
            reason = "empty_row"
        elif len(cells) <= slot:
            reason = "short_row"
        elif cells[slot] is None:
            reason = "null_id"
        elif cells[slot] == "":
            reason = "empty_id"
        else:
            reason = None
            ids.append((list_id, day, pos, cells[slot]))
        if reason:
            rejects.append((list_id, day, pos, reason))
    assert bag(rj.secid_extract(spark, root).collect()) == bag(ids)
    assert bag(rj.list_entry_rejects(spark, root).collect()) == bag(rejects)
    first = []
    by_day: dict[dt.date, list] = {}
    for row in ids:
        by_day.setdefault(row[1], []).append(row)
    for rows in by_day.values():
        first.extend(sorted(rows, key=lambda r: (r[2], r[0]))[:100])
    assert bag(rj.first_n_securities(spark, root).collect()) == bag(first)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [
        (rj.secid_extract, rj.LISTED_IDS_SQL),
        (rj.list_entry_rejects, rj.LIST_REJECTS_SQL),
        (rj.first_n_securities, rj.FIRST_IDS_SQL),
        (rj.history_requests, rj.HISTORY_REQUESTS_SQL),
        (rj.response_filter, rj.RESPONSE_CLASSES_SQL),
        (rj.securities_scan, rj.LISTED_ENTRIES_SQL),
        (rj.drop_empty_rows, rj.NON_EMPTY_ENTRIES_SQL),
        (rj.history_row_rejects, rj.ROW_LENGTH_REJECTS_SQL),
        (rj.request_outcomes, rj.REQUEST_OUTCOMES_SQL),
        (rj.history_fetch, rj.HISTORY_FETCH_SQL),
        (rj.fetch_stats, rj.FETCH_STATS_SQL),
        (rj.listing_spans, rj.LISTING_SPANS_SQL),
    ],
    ids=["secid_extract", "list_entry_rejects", "first_n", "history_requests", "response_filter",
         "securities_scan", "drop_empty_rows", "history_row_rejects", "request_outcomes",
         "history_fetch", "fetch_stats", "listing_spans"],
)
def test_list_jobs_equal_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_header_without_secid_fails(spark):
    # Made-up list page whose header has no SECID column.
    body = json.dumps({"securities": {"columns": ["BOARDID"], "data": [["TQOB"]]}})
    pages = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), 0, None, "u", 200, body, None)],
        "list_id bigint, load_date date, start int, fetched_at timestamp, url string, "
        "status int, body string, error string",
    )
    from bondmart.operators import listing

    with pytest.raises(Exception, match="SECID"):
        listing.secid_extract(listing.securities_scan(pages)).collect()
