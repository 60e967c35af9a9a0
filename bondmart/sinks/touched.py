"""Trading days whose fact has to be recomputed, logged before a load changes their rows.

A load replaces operational rows first and the fact afterwards. If it stops in between,
a rerun no longer sees which days the removed rows belonged to; the log still names them.
It is an append-only Parquet table of (load_id, tradedate); a row without a day says that
the load's days are done. Only lists of days reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.sinks.storage import exists

SCHEMA = "load_id string, tradedate date"


def _append(spark: SparkSession, log: str, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(log)


def note(spark: SparkSession, log: str, days) -> None:
    """Log the trading days that a load is about to touch."""
    load_id = uuid.uuid4().hex
    _append(spark, log, [(load_id, day) for day in sorted(days)])


def waiting(spark: SparkSession, log: str) -> dict[str, set]:
    """The logged days of every load whose fact has not been recomputed since."""
    if not exists(spark, log):
        return {}
    rows: DataFrame = spark.read.schema(SCHEMA).parquet(log)
    done = rows.where("tradedate IS NULL").select("load_id")
    left = rows.join(done, "load_id", "left_anti").groupBy("load_id").agg(F.collect_set("tradedate"))
    return {r[0]: set(r[1]) for r in left.collect()}


def done(spark: SparkSession, log: str, load_ids) -> None:
    """Mark loads whose days the fact now reflects."""
    _append(spark, log, [(load_id, None) for load_id in load_ids])
