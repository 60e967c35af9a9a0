"""Incremental loads driven by Structured Streaming.

Both jobs read a growing folder of Parquet files as a stream and use
``foreachBatch`` only to learn which days a micro-batch touched; each touched
day is then rebuilt whole from the stored data with the same batch plans as
the daily and backfill jobs. A micro-batch may hold part of a day or be
replayed after a failure; rebuilding whole days makes both harmless, and the
checkpoint records which files are done so a restart resumes where it stopped.
No streaming state or watermark is needed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bondmart.operators.listing import DEFAULT_BOARD
from bondmart.plans import ingest, load
from bondmart.schema import HIST_RESPONSES_SCHEMA, RAW_SCHEMA
from bondmart.sources.tables import read_parquet

log = logging.getLogger(__name__)


def _touched_days(batch: DataFrame) -> list:
    return sorted(r[0] for r in batch.select("load_date").distinct().collect() if r[0] is not None)


def incremental_load(
    spark: SparkSession,
    wh: load.Warehouse,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the raw layer into the operational table and refresh the marts per batch.

    With ``available_now`` the query processes everything landed so far and
    stops; otherwise it keeps running and picks up new landing days.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(wh.raw)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        days = _touched_days(batch)
        if not days:
            return
        session = batch.sparkSession
        report = load.replace_days(session, wh, days)
        load.refresh_marts(session, wh, report)
        log.info("batch %s reloaded landing days %s, fact days %s", batch_id, days, report.fact_days)

    writer = (
        stream.select("load_date")
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint or f"{wh.checkpoints}/incremental_load")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def land_responses(
    spark: SparkSession,
    list_path: str,
    hist_path: str,
    raw_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    board: str = DEFAULT_BOARD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream stored history responses and keep the raw layer current, with no cap on ids.

    Every load date seen in a micro-batch is re-ingested whole from all
    stored list pages and responses of that date, so a retry arriving in a
    later batch replaces the earlier attempt in the landed day.
    """
    reader = spark.readStream.schema(HIST_RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(hist_path)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        days = _touched_days(batch)
        if not days:
            return
        session = batch.sparkSession
        pages = read_parquet(session, list_path, "list_responses")
        hist = read_parquet(session, hist_path, "hist_responses")
        result = ingest.ingest_days(
            pages, hist, days, raw_path, rejects_path, None, board, log_stats=False
        )
        log.info("batch %s landed %s rows for %s", batch_id, result.rows, days)

    writer = (
        stream.select("load_date")
        .writeStream.foreachBatch(land_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
