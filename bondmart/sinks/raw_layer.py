"""The raw layer: gzip Parquet, one folder per landing day.

Writes use dynamic partition overwrite, so a rerun replaces exactly the days
it carries and leaves every other day alone; rows without any day write
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondmart.schema import RAW_COLUMNS
from bondmart.sinks.observed import Written, observed


def write_raw(rows: DataFrame, raw_path: str) -> Written:
    """Land ``rows`` under ``raw_path`` partitioned by ``load_date``.

    Returns the rows written and the landing days replaced. The rebalance
    hint clusters rows by day so each task writes few files, while adaptive
    execution still splits a day that is too large for one task and merges
    days that are too small.
    """
    out, result = observed(rows.select(*RAW_COLUMNS), "raw_rows", "load_date")
    overwrite_days(out.hint("rebalance", "load_date"), raw_path)
    return result()


def overwrite_days(rows: DataFrame, raw_path: str) -> None:
    """Replace the landing days present in ``rows``; each of their partitions gives a day one file."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("load_date")
        .parquet(raw_path)
    )
