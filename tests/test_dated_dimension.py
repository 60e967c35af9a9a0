"""Updating the dated dimension with newly landed days, and doing so twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bondmart.operators.marts import update_history
from bondmart.schema import DATED_DIM_SCHEMA


def version(secid: str, name: str, start: int, end: int | None, matures: int | None = None):
    days = [None if day is None else dt.date(2024, 3, day) for day in (matures, start, end)]
    return (secid, name, days[0], Decimal(1000), "RUB", "RUB", *days[1:])


def test_versions_end_join_and_stay(spark):
    old = [
        version("same", "a", 1, 4), version("same", "b", 5, None), version("other", "a", 1, None),
        version("redone", "a", 1, 9), version("redone", "b", 10, None), version("redone", "c", 12, None),
        version("gone", "a", 1, 5), version("untouched", "a", 1, None), version("dated", "a", 1, None, 30),
    ]
    fresh = [
        version("same", "b", 10, 11), version("same", "c", 12, None), version("other", "b", 10, None),
        version("redone", "a", 10, None), version("gone", "a", 10, None), version("new", "a", 10, None),
        version("dated", "a", 10, None),
    ]
    fresh_rows = spark.createDataFrame(fresh, DATED_DIM_SCHEMA)
    updated = update_history(spark.createDataFrame(old, DATED_DIM_SCHEMA), fresh_rows)
    wanted = {
        version("same", "a", 1, 4), version("same", "b", 5, 11), version("same", "c", 12, None),
        version("other", "a", 1, 9), version("other", "b", 10, None), version("redone", "a", 1, None),
        version("gone", "a", 1, 5), version("gone", "a", 10, None), version("untouched", "a", 1, None),
        version("new", "a", 10, None), version("dated", "a", 1, 9, 30), version("dated", "a", 10, None),
    }
    found = [tuple(row) for row in updated.collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    again = spark.createDataFrame(found, DATED_DIM_SCHEMA)
    assert {tuple(row) for row in update_history(again, fresh_rows).collect()} == wanted
