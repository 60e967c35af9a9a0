"""Fetching history in blocks that a stopped run leaves complete.

The stored responses are the only record of progress: what they settle is never requested
again, so a run that was stopped, or met failures, is made up for by running it once more.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.operators import responses
from bondmart.schema import HIST_RESPONSES_SCHEMA
from bondmart.session import ensure_checkpoint_dir
from bondmart.sinks.storage import exists
from bondmart.sources import http
from bondmart.sources.tables import read_parquet

log = logging.getLogger(__name__)


def fetch_missing(
    spark: SparkSession,
    requests: DataFrame,
    store: str,
    fetch: Callable[[DataFrame], DataFrame] = http.fetch_responses,
    block_requests: int = 1000,
) -> int:
    """Make every request that the responses in ``store`` do not settle; returns how many.

    ``store`` is a folder partitioned by ``load_date``, made on the first run. ``requests`` are
    rows of ``history_requests``; ``fetch`` answers them, by default from the API. About
    ``block_requests`` go out at a time, and their responses are committed by one write: a run
    that stops loses the answers of one block at most. Failed requests are stored like the
    others and made again by the next run.
    """
    ensure_checkpoint_dir(spark)
    stored = spark.createDataFrame([], HIST_RESPONSES_SCHEMA)
    if exists(spark, store):
        stored = read_parquet(spark, store, "hist_responses")
    # The list is fixed before the first write, which changes what is missing.
    missing = responses.refetch_requests(requests, stored).drop("attempts", "reason").checkpoint()
    total = missing.count()
    blocks = -(-total // block_requests)
    for block in range(blocks):
        due = missing.where(F.pmod(F.xxhash64("list_id", "pos"), F.lit(blocks)) == block)
        http.store_responses(fetch(due), store)
        log.info("stored block %s of %s", block + 1, blocks)
    return total
