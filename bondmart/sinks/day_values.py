"""Distinct values of every load date of the operational table, stored for later jobs.

A fact reload needs to know which load dates hold rows of a trading day, and the dimension
needs every date's bond attributes. Both are read from here, so a job opens only the
operational partitions that changed since the last one.

Each stored row carries a checksum of the file names it was computed from. Spark gives every
written file a new name, so a load date that was replaced or appended to, by whatever job and
however that job ended, no longer matches and is read again. Every operational row has a load date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondmart.functions.columns import in_days
from bondmart.schema import ODS_SCHEMA
from bondmart.sinks.ods import read_ods
from bondmart.sinks.storage import exists

DAY = "trade_session_date"


def _checksums(ods: DataFrame) -> dict[dt.date, str]:
    """A checksum of each load date's file names, as listed when the read is planned."""
    names = defaultdict(list)
    for path in ods.inputFiles():
        folder, name = path.split("/")[-2:]
        names[dt.date.fromisoformat(folder.removeprefix(f"{DAY}="))].append(name)
    return {day: hashlib.sha256("/".join(sorted(files)).encode()).hexdigest() for day, files in names.items()}


def day_values(spark: SparkSession, ods_path: str, store: str, columns: list[str]) -> DataFrame:
    """The distinct (load date, ``columns``) of the whole operational table, but for rows of nulls only.

    ``store`` is the folder that keeps them. Load dates whose files changed are read and
    stored first, all in one job. Only dates and checksums reach the driver.
    """
    ods = read_ods(spark, ods_path)
    # One row for each load date. Spark does not know the size of such a table, and would shuffle all
    # stored values to join it.
    days = F.broadcast(spark.createDataFrame(list(_checksums(ods).items()), f"{DAY} date, files string"))
    schema = StructType([ODS_SCHEMA[name] for name in columns]).add("files", "string").add(ODS_SCHEMA[DAY])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(store).join(days, [DAY, "files"], "left_semi")

    stale = days
    if exists(spark, store):
        stale = days.join(stored().select(DAY).distinct(), DAY, "left_anti")
    changed = [row[0] for row in stale.select(DAY).collect()]
    if changed:
        found = ods.where(in_days(DAY, changed)).select(*columns, DAY).distinct()
        # A row of nulls for each date says that it was read, even if it holds no rows.
        read = days.where(in_days(DAY, changed)).select(*[F.lit(None).cast(schema[c].dataType).alias(c) for c in columns], DAY)
        (
            found.unionByName(read).join(days, DAY)
            .select(*schema.fieldNames()).hint("rebalance", DAY)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(store)
        )
    elif not exists(spark, store):
        return spark.createDataFrame([], schema).drop("files")
    return stored().drop("files").na.drop("all", subset=columns)
