"""Jobs over stored list pages and history responses (read-only: each returns a DataFrame)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmart.operators import listing, responses, scope
from bondmart.plans import ingest
from bondmart.sources import http
from bondmart.sources.tables import read_table

# Security-list entries, one row per element of every successful page's data.
LISTED_ENTRIES_SQL = """
WITH pages AS (
  SELECT list_id, load_date, start, body::JSON AS doc
  FROM list_responses
  WHERE status = 200 AND json_valid(body)
    AND json_type(body::JSON, '$.securities') = 'OBJECT'
    AND json_type(body::JSON, '$.securities.columns') = 'ARRAY'
    AND json_type(body::JSON, '$.securities.data') = 'ARRAY')
SELECT list_id, load_date, CAST(start + i - 1 AS INTEGER) AS pos,
       CAST(doc -> '$.securities.columns' AS VARCHAR[]) AS columns,
       CASE WHEN json_type(doc, '$.securities.data[' || (i - 1) || ']') = 'NULL' THEN NULL
            ELSE CAST(doc -> ('$.securities.data[' || (i - 1) || ']') AS VARCHAR[]) END AS cells
FROM pages, range(1, CAST(json_array_length(doc, '$.securities.data') AS BIGINT) + 1) AS r(i)
"""

# Valid listed ids: the SECID cell of each entry, when present and non-empty.
LISTED_IDS_SQL = f"""
WITH scan AS ({LISTED_ENTRIES_SQL}),
slotted AS (SELECT *, list_position(columns, 'SECID') AS slot FROM scan)
SELECT list_id, load_date, pos, cells[slot] AS secid
FROM slotted
WHERE cells IS NOT NULL AND len(cells) >= slot AND cells[slot] IS NOT NULL AND cells[slot] <> ''
"""

LISTING_SPANS_SQL = f"""
SELECT secid, min(load_date) AS first_listed, max(load_date) AS last_listed,
       count(DISTINCT load_date) AS days_listed, count(*) AS entries
FROM ({LISTED_IDS_SQL})
GROUP BY secid
"""

LIST_REJECTS_SQL = f"""
WITH scan AS ({LISTED_ENTRIES_SQL}),
slotted AS (SELECT *, list_position(columns, 'SECID') AS slot FROM scan)
SELECT list_id, load_date, pos,
       CASE WHEN cells IS NULL THEN 'null_row'
            WHEN len(cells) = 0 THEN 'empty_row'
            WHEN len(cells) < slot THEN 'short_row'
            WHEN cells[slot] IS NULL THEN 'null_id'
            ELSE 'empty_id' END AS reason
FROM slotted
WHERE cells IS NULL OR len(cells) < slot OR cells[slot] IS NULL OR cells[slot] = ''
"""

FIRST_IDS_SQL = f"""
SELECT list_id, load_date, pos, secid FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY pos, list_id) AS rn
  FROM ({LISTED_IDS_SQL}))
WHERE rn <= 100
"""

HISTORY_REQUESTS_SQL = f"""
SELECT list_id, pos, secid, load_date,
       'https://iss.exchange.example/iss/history/engines/stock/markets/bonds/boards/TQOB/securities/'
       || secid || '.json?from=' || strftime(load_date, '%Y-%m-%d')
       || '&till=' || strftime(load_date, '%Y-%m-%d') || '&iss.meta=off' AS url
FROM ({LISTED_IDS_SQL})
"""

RESPONSE_CLASSES_SQL = """
SELECT resp_id, reason IS NULL AS accepted, reason FROM (
  SELECT resp_id,
         CASE WHEN status IS NULL THEN 'transport'
              WHEN status < 200 OR status > 299 THEN 'http_status'
              WHEN body IS NULL OR NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT'
                THEN 'invalid_json'
         END AS reason
  FROM hist_responses)
"""

# Every data entry of every accepted history response, with its size and its header's size.
HISTORY_ENTRIES_SQL = """
WITH accepted AS (
  SELECT resp_id, secid, load_date, list_id, pos, fetched_at, body::JSON AS doc
  FROM hist_responses
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
blocks AS (
  SELECT *, CASE WHEN json_type(doc, '$.history.columns') = 'ARRAY'
                 THEN json_array_length(doc, '$.history.columns') ELSE 0 END AS n_columns
  FROM accepted WHERE json_type(doc, '$.history.data') = 'ARRAY')
SELECT resp_id, secid, load_date, list_id, pos, CAST(n_columns AS INTEGER) AS n_columns,
       CAST(i - 1 AS INTEGER) AS row_pos,
       json_type(doc, '$.history.data[' || (i - 1) || ']') AS kind,
       CAST(json_array_length(doc, '$.history.data[' || (i - 1) || ']') AS INTEGER) AS n_cells
FROM blocks, range(1, CAST(json_array_length(doc, '$.history.data') AS BIGINT) + 1) AS r(i)
"""

NON_EMPTY_ENTRIES_SQL = f"""
SELECT resp_id, row_pos, n_cells FROM ({HISTORY_ENTRIES_SQL})
WHERE kind = 'ARRAY' AND n_cells > 0
"""

ROW_LENGTH_REJECTS_SQL = f"""
SELECT resp_id, row_pos, n_cells, n_columns, load_date, secid FROM ({HISTORY_ENTRIES_SQL})
WHERE kind = 'ARRAY' AND n_cells > 0 AND n_cells <> n_columns
"""

LATEST_ATTEMPTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY list_id, pos
                               ORDER BY fetched_at DESC, resp_id DESC) AS attempt
  FROM hist_responses)
WHERE attempt = 1
"""

DECODED_PER_RESPONSE_SQL = f"""
SELECT resp_id, count(*) AS decoded_rows FROM ({HISTORY_ENTRIES_SQL})
WHERE kind = 'ARRAY' AND n_cells > 0 AND n_cells = n_columns
GROUP BY resp_id
"""

REQUEST_OUTCOMES_SQL = f"""
SELECT l.load_date,
       coalesce(CASE WHEN l.status IS NULL THEN 'transport'
                     WHEN l.status < 200 OR l.status > 299 THEN 'http_status'
                     WHEN l.body IS NULL OR NOT json_valid(l.body)
                          OR json_type(l.body::JSON) <> 'OBJECT' THEN 'invalid_json' END,
                CASE WHEN d.decoded_rows > 0 THEN 'rows' ELSE 'no_rows' END) AS outcome,
       count(*) AS requests
FROM ({LATEST_ATTEMPTS_SQL}) AS l
LEFT JOIN ({DECODED_PER_RESPONSE_SQL}) AS d USING (resp_id)
GROUP BY 1, 2
"""

FETCH_STATS_SQL = f"""
WITH scan AS ({LISTED_ENTRIES_SQL}),
ids AS ({LISTED_IDS_SQL}),
selected AS ({FIRST_IDS_SQL}),
per_entry AS (
  SELECT s.load_date, d.decoded_rows
  FROM selected AS s
  LEFT JOIN ({LATEST_ATTEMPTS_SQL}) AS l ON l.list_id = s.list_id AND l.pos = s.pos
  LEFT JOIN ({DECODED_PER_RESPONSE_SQL}) AS d ON d.resp_id = l.resp_id)
SELECT c.load_date, c.listed,
       coalesce(v.valid_ids, 0) AS valid_ids,
       coalesce(o.selected, 0) AS selected,
       coalesce(o.requests_with_rows, 0) AS requests_with_rows,
       coalesce(o.total_rows, 0) AS total_rows
FROM (SELECT load_date, count(*) AS listed FROM scan GROUP BY 1) AS c
LEFT JOIN (SELECT load_date, count(*) AS valid_ids FROM ids GROUP BY 1) AS v USING (load_date)
LEFT JOIN (SELECT load_date, count(*) AS selected,
                  count(*) FILTER (WHERE decoded_rows > 0) AS requests_with_rows,
                  CAST(coalesce(sum(decoded_rows), 0) AS BIGINT) AS total_rows
           FROM per_entry GROUP BY 1) AS o USING (load_date)
"""


def list_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "list_responses")


def hist_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hist_responses")


def securities_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every successful security-list page, with its place in the day's list."""
    return listing.securities_scan(list_pages(spark, root))


def secid_extract(spark: SparkSession, root: str) -> DataFrame:
    """Valid listed ids in list order."""
    return listing.secid_extract(listing.securities_scan(list_pages(spark, root)))


def list_entry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed entries without a usable id, with the reason."""
    return listing.list_entry_rejects(listing.securities_scan(list_pages(spark, root)))


def first_n_securities(
    spark: SparkSession, root: str, n: int = listing.DEFAULT_LIMIT
) -> DataFrame:
    """The first ``n`` valid ids of each day's list."""
    ids = listing.secid_extract(listing.securities_scan(list_pages(spark, root)))
    return listing.first_n_securities(ids, n)


def listing_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last list day, list days and entries of every valid listed id."""
    ids = listing.secid_extract(listing.securities_scan(list_pages(spark, root)))
    return listing.listing_spans(ids)


def history_requests(
    spark: SparkSession,
    root: str,
    board: str = listing.DEFAULT_BOARD,
    host: str = listing.DEFAULT_HOST,
) -> DataFrame:
    """One history request per valid listed id (no cap)."""
    ids = listing.secid_extract(listing.securities_scan(list_pages(spark, root)))
    return listing.history_requests(ids, board, host)


def response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every history response, accepted or rejected with its reason."""
    return responses.response_filter(hist_responses(spark, root))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data entries of accepted responses that hold at least one value slot."""
    return responses.drop_empty_rows(hist_responses(spark, root))


def history_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw history rows of every accepted response, each by its own header."""
    return responses.history_decode(hist_responses(spark, root))


def secid_attach(spark: SparkSession, root: str) -> DataFrame:
    """The id each decoded row is stored under, next to the requested id."""
    return responses.secid_attach(hist_responses(spark, root))


def history_union(spark: SparkSession, root: str) -> DataFrame:
    """All decoded history rows of all accepted responses, matched by field name."""
    return responses.history_union(hist_responses(spark, root))


def history_row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data entries whose length differs from their header's."""
    return responses.history_row_rejects(hist_responses(spark, root))


def schema_infer(spark: SparkSession, root: str) -> DataFrame:
    """Each history field's type over every value of every accepted response."""
    return responses.schema_infer(hist_responses(spark, root))


def schema_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """History fields typed differently on different load dates."""
    return responses.schema_drift_by_day(hist_responses(spark, root))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome counts of history requests per requested day."""
    return responses.request_outcomes(hist_responses(spark, root))


def fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: listed, valid and selected ids, requests with rows, rows."""
    return ingest.fetch_stats(list_pages(spark, root), hist_responses(spark, root))


def history_for_securities(
    spark: SparkSession, root: str, board: str = listing.DEFAULT_BOARD
) -> DataFrame:
    """Each valid listed id joined with its stored history of the list's day on ``board``."""
    ids = listing.secid_extract(listing.securities_scan(list_pages(spark, root)))
    return scope.history_for_securities(ids, read_table(spark, root, "raw_history"), board)


HISTORY_FETCH_SQL = f"""
WITH latest AS (
  SELECT url, fetched_at, status, body, error FROM hist_responses WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, resp_id DESC) = 1)
SELECT r.list_id, r.pos, r.secid, 'TQOB' AS boardid, r.load_date, r.url, l.fetched_at, l.status, l.body,
       CASE WHEN l.url IS NULL THEN 'not stored' ELSE l.error END AS error
FROM ({HISTORY_REQUESTS_SQL}) AS r LEFT JOIN latest AS l ON r.url = l.url
"""


def history_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Every history request of the stored lists, answered from the stored responses."""
    ids = listing.secid_extract(listing.securities_scan(read_table(spark, root, "list_responses")))
    return http.replay_responses(listing.history_requests(ids), read_table(spark, root, "hist_responses"))


REFETCH_REQUESTS_SQL = f"""
WITH attempts AS (SELECT list_id, pos, count(*) AS attempts FROM hist_responses GROUP BY ALL),
last AS (SELECT l.list_id, l.pos, c.reason FROM ({LATEST_ATTEMPTS_SQL}) AS l JOIN ({RESPONSE_CLASSES_SQL}) AS c USING (resp_id))
SELECT r.list_id, r.pos, r.secid, r.load_date, r.url, coalesce(a.attempts, 0) AS attempts,
       CASE WHEN a.attempts IS NULL THEN 'not_requested' ELSE last.reason END AS reason
FROM ({HISTORY_REQUESTS_SQL}) AS r
LEFT JOIN attempts AS a ON a.list_id = r.list_id AND a.pos = r.pos
LEFT JOIN last ON last.list_id = r.list_id AND last.pos = r.pos
WHERE a.attempts IS NULL OR last.reason IS NOT NULL
"""


def history_refetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """History requests still to be made or repeated, so that no listed bond drops out of a day."""
    return responses.refetch_requests(history_requests(spark, root), hist_responses(spark, root))
