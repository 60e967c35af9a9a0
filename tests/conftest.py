"""Shared fixtures: one local Spark session and a DuckDB view of the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from bondmart.session import build_session

TABLE_NAMES = [
    "list_responses",
    "hist_responses",
    "raw_history",
    "raw_loaded",
    "ods_bond",
    "dim_prior",
    "dim_dated",
    "fct_prior",
    "run_requests",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="bondmart-tests-")
    session = build_session(
        master="local[4]",
        app_name="bondmart-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, comparable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, root: str) -> int:
    """The Spark result equals the SQL result on DuckDB, as a bag of rows."""
    got = spark_df.collect()
    con = duck(root)
    want = con.execute(sql).fetchall()
    con.close()
    got_bag, want_bag = bag(got), bag(want)
    if got_bag != want_bag:
        extra = list((got_bag - want_bag).items())[:5]
        missing = list((want_bag - got_bag).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"unexpected: {extra}; missing: {missing}"
        )
    return len(got)
