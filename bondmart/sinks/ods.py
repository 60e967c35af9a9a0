"""The operational table: Parquet partitioned by load date (``trade_session_date``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmart.schema import ODS_COLUMNS
from bondmart.sinks.observed import Written, observed
from bondmart.sinks.storage import exists
from bondmart.sources.tables import read_parquet


def read_ods(spark: SparkSession, ods_path: str) -> DataFrame:
    return read_parquet(spark, ods_path, "ods_bond")


def _writer(rows: DataFrame, label: str):
    out, result = observed(rows.select(*ODS_COLUMNS), label, "trade_session_date", "tradedate")
    return out.hint("rebalance", "trade_session_date").write.partitionBy("trade_session_date"), result


def append(spark: SparkSession, rows: DataFrame, ods_path: str) -> Written:
    """Append conformed rows without deduplicating; the target must already exist."""
    if not exists(spark, ods_path):
        raise FileNotFoundError(f"operational table not found: {ods_path}")
    writer, result = _writer(rows, "ods_appended")
    writer.mode("append").parquet(ods_path)
    return result()


def replace_days(rows: DataFrame, ods_path: str) -> Written:
    """Replace the load dates present in ``rows`` and leave every other load date alone.

    Returns the rows written, the load dates replaced and the trading days
    of the new rows.
    """
    writer, result = _writer(rows, "ods_replaced")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(ods_path)
    return result()


def create(rows: DataFrame, ods_path: str) -> None:
    """Create the operational table from existing rows (first load of a warehouse)."""
    rows.select(*ODS_COLUMNS).write.mode("errorifexists").partitionBy(
        "trade_session_date"
    ).parquet(ods_path)
