"""Fetching history responses from the exchange's API.

One request per row of a request table (``history_requests``); the number
of partitions bounds how many requests run at once, which is how load on
the API is limited. Each request is network I/O, so it runs in Python inside
``mapInPandas``; a failure (HTTP error, timeout) affects only its own row.
Spark may recompute a partition and repeat its requests, so the responses
are written once with ``store_responses`` and every later step decodes them
from storage.

The transport is injected: ``HttpTransport`` calls the API, and tests can pass any
object with the same ``get`` method. ``replay_responses`` answers requests from earlier
responses, so ingest can be re-run without touching the API.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.schema import HIST_RESPONSES_SCHEMA

FETCHED = (
    "list_id bigint, pos int, secid string, boardid string, load_date date, url string, "
    "fetched_at timestamp, status int, body string, error string"
)


class HttpTransport:
    """GET over HTTP(S) with a per-request timeout."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout
        self._session = None

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        import requests

        if self._session is None:
            self._session = requests.Session()
        try:
            resp = self._session.get(url, timeout=self.timeout)
        except requests.Timeout:
            return None, None, f"read timed out after {self.timeout:g} s"
        except requests.RequestException as exc:
            return None, None, str(exc)
        error = None if resp.ok else f"HTTP {resp.status_code}"
        return resp.status_code, resp.text, error


def fetch_responses(
    requests_df: DataFrame,
    transport_factory: Callable[[], object] = HttpTransport,
    concurrency: int = 4,
    board: str = "TQOB",
) -> DataFrame:
    """Issue one GET per request row; at most ``concurrency`` partitions fetch at once."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body, error = transport.get(row.url)
                out.append(
                    {
                        "list_id": row.list_id,
                        "pos": row.pos,
                        "secid": row.secid,
                        "boardid": board,
                        "load_date": row.load_date,
                        "url": row.url,
                        "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                        "status": status,
                        "body": body,
                        "error": error,
                    }
                )
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FETCHED.split(", ")])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    requests_df = requests_df.select("list_id", "pos", "secid", "load_date", "url")
    return requests_df.repartition(concurrency).mapInPandas(fetch, FETCHED)


def store_responses(fetched: DataFrame, path: str) -> None:
    """Append fetched responses, with a response id, partitioned by requested day."""
    rid = F.xxhash64("list_id", "pos", "url", "fetched_at")
    fetched.withColumn("resp_id", rid).select(*HIST_RESPONSES_SCHEMA.fieldNames()).write.mode(
        "append"
    ).partitionBy("load_date").parquet(path)


def replay_responses(requests_df: DataFrame, stored: DataFrame, board: str = "TQOB") -> DataFrame:
    """Answer every request with the latest stored attempt of its URL instead of the API.

    The latest attempt is found on narrow columns and bodies are joined last. A request whose
    URL was never stored answers like a failed transfer, with the error ``not stored``.
    """
    last = F.max(F.struct("fetched_at", "resp_id")).alias("last")
    latest = stored.where("url IS NOT NULL").groupBy("url").agg(last).select("last.resp_id")
    answers = stored.join(latest, "resp_id", "left_semi").select("url", "fetched_at", "status", "body", "error")
    found = answers.withColumn("found", F.lit(True))
    return requests_df.join(found, "url", "left").select(
        "list_id", "pos", "secid", F.lit(board).alias("boardid"), "load_date", "url", "fetched_at", "status", "body",
        F.when(F.col("found"), F.col("error")).otherwise(F.lit("not stored")).alias("error"),
    )
