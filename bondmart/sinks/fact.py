"""The daily fact: Parquet partitioned by ``tradedate``, reloaded a day at a time.

A reload overwrites exactly the trading days it recomputes (dynamic
partition overwrite). A requested day that has no operational rows any more
must end up empty, which an overwrite driven by the data alone cannot
express, so such a day's partition is overwritten with an empty file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmart.functions.columns import in_days
from bondmart.operators.marts import fct_bond_day
from bondmart.operators.quality import as_date
from bondmart.schema import FACT_COLUMNS, FACT_SCHEMA
from bondmart.sinks.observed import observed
from bondmart.sinks.storage import clear_day
from bondmart.sources.tables import read_parquet


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return read_parquet(spark, fact_path, "fct_prior")


def create(rows: DataFrame, fact_path: str) -> None:
    """Create the fact from existing rows (first load of a warehouse)."""
    rows.select(*FACT_COLUMNS).write.mode("errorifexists").partitionBy("tradedate").parquet(
        fact_path
    )


def reload_days(spark: SparkSession, ods: DataFrame, fact_path: str, days: list) -> list:
    """Recompute the fact for every trading day in ``days`` from the operational table.

    The day filter is a range plus an ``IN`` list, both pushed into the
    Parquet scan, so row groups of other days are skipped. Returns the requested days that had
    no operational rows and were cleared. Only lists of days reach the
    driver, never fact rows.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return []
    rows = fct_bond_day(ods.where(in_days("tradedate", wanted)))
    out, result = observed(rows, "fact_reloaded", "tradedate")
    (
        out.hint("rebalance", "tradedate")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tradedate")
        .parquet(fact_path)
    )
    written = set(result().days)
    empty_days = [d for d in wanted if d not in written]
    for day in empty_days:
        clear_day(spark, fact_path, "tradedate", day, FACT_SCHEMA)
    return empty_days
