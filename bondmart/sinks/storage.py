"""Small file-system questions the writers need answered, through Hadoop's FileSystem.

Going through Hadoop's API (rather than the local ``os`` module) means the
same code works on HDFS, object stores and local disks alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def clear_day(spark: SparkSession, table: str, column: str, day: dt.date, schema: StructType) -> None:
    """Leave the partition ``column`` = ``day`` of a Parquet table with no rows.

    An overwrite driven by the data alone replaces nothing where there are no rows, so the
    partition is overwritten with an empty file.
    """
    part = f"{table}/{column}={day.isoformat()}"
    if exists(spark, part):
        no_rows = spark.createDataFrame([], schema).drop(column)
        no_rows.coalesce(1).write.mode("overwrite").parquet(part)


def remove_tree(spark: SparkSession, made: str) -> None:
    """Remove a folder that the calling job has made itself."""
    fs, hpath = _fs(spark, made)
    fs.delete(hpath, True)
