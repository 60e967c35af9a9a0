"""Keeping an intermediate table in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.session import ensure_checkpoint_dir


def text_hash(text: str = "text") -> Column:
    """What tells rows with the same ``doc_id`` apart: a hash of the column ``text``, null being empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder for intermediate tables, within the one ``spark.checkpoint.dir`` names.

    A session without that setting fails: other machines could not read a folder of this one.
    """
    context = spark.sparkContext
    ensure_checkpoint_dir(spark)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read on from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``settle``, but as Parquet, so that each later step reads only its own columns."""
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
