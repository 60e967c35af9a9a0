"""Merging a landing day's many small files into few large ones.

The days concerned are first copied whole to a work folder; then the copy is written over
them. Overwriting a day takes its old files away just before the new ones appear, so a run
that stops there leaves days with files missing. The next run finds the copy, fills in those
days and leaves all others alone. Nothing else may land the same days during a run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.functions.columns import in_days
from bondmart.schema import RAW_COLUMNS
from bondmart.sinks.raw_layer import overwrite_days, write_raw
from bondmart.sinks.storage import child_names, exists, remove_tree
from bondmart.sources.tables import read_parquet

TARGET_BYTES = 256 * 1024 * 1024
#: Files that a task may have open at once before it sorts its rows by day.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def layer_files(spark: SparkSession, layer: str) -> DataFrame:
    """(load_date, name, length) of every file of the raw layer; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(layer)
    day = F.regexp_extract("path", "/load_date=([^/]+)/", 1).cast("date")
    return files.select(day.alias("load_date"), F.element_at(F.split("path", "/"), -1).alias("name"), "length")


def uneven_days(files: DataFrame, target_bytes: int) -> list[dt.date]:
    """Days with files under half the target size, unless it is their only one, or over twice that size."""
    small = (F.count("*") > 1) & (F.min("length") < target_bytes / 2)
    sizes = files.groupBy("load_date").agg((small | (F.max("length") > 2 * target_bytes)).alias("uneven"))
    return sorted(row[0] for row in sizes.where("uneven").collect())


def _write_back(spark: SparkSession, copy: str, layer: str, days: list[dt.date], target_bytes: int) -> None:
    """Write ``days`` from the copy over the layer, each in as many files as its size there asks for.

    A task writes one file of one day, so its rows need no sorting, which would hold them all in memory.
    """
    sizes = layer_files(spark, copy).where(in_days("load_date", days)).groupBy("load_date").agg(F.sum("length"))
    plan, total = [], 0
    for day, size in sorted(sizes.collect()):
        count = max(1, round(size / target_bytes))
        plan.append((day, total, count))
        total += count
    places = spark.createDataFrame(plan, "load_date date, first int, files int")
    rows = read_parquet(spark, copy, "raw_history").join(F.broadcast(places), "load_date")
    spread = rows.withColumn("file", (F.col("first") + F.monotonically_increasing_id() % F.col("files")).cast("int"))
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "1")
    try:
        overwrite_days(spread.repartitionById(total, "file").select(*RAW_COLUMNS), layer)
    finally:
        spark.conf.set(OPEN_FILES, before)


def restore_days(spark: SparkSession, layer: str, work: str, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Fill in the days that a stopped run left without some or all of their files.

    Such a day has lost files that the copy was made from and has gained none.
    """
    restored = []
    for name in child_names(spark, work):
        copy = f"{work}/{name}"
        if not exists(spark, f"{copy}/files/_SUCCESS") or exists(spark, f"{copy}/settled"):
            continue
        before = spark.read.parquet(f"{copy}/files").select("load_date", "name", F.lit(True).alias("old"))
        now = layer_files(spark, layer).select("load_date", "name", F.lit(True).alias("new"))
        days = before.join(now, ["load_date", "name"], "full").groupBy("load_date").agg(
            (F.max(F.col("new").isNull()) & ~F.max(F.col("old").isNull())).alias("lost")
        )
        lost = sorted(row[0] for row in days.where("lost").collect())
        if lost:
            _write_back(spark, f"{copy}/rows", layer, lost, target_bytes)
        restored += lost
        spark.range(1).write.mode("overwrite").parquet(f"{copy}/settled")
    return restored


def compact_layer(spark: SparkSession, layer: str, work: str, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Rewrite the landing days whose files are far from the target size; returns those days.

    A day smaller than the target becomes one file, a larger one gets files of about that size.
    Rows stay as they are. Days already like that are not touched, so a second run writes nothing.
    ``work`` is a folder for this layer's copies alone; a finished run removes its own.
    """
    restore_days(spark, layer, work, target_bytes)
    files = layer_files(spark, layer)
    days = uneven_days(files, target_bytes)
    if days:
        copy = f"{work}/{uuid.uuid4().hex}"
        write_raw(read_parquet(spark, layer, "raw_history").where(in_days("load_date", days)), f"{copy}/rows")
        files.where(in_days("load_date", days)).write.parquet(f"{copy}/files")
        _write_back(spark, f"{copy}/rows", layer, days, target_bytes)
        remove_tree(spark, copy)
    return days
