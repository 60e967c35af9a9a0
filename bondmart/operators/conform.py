"""Raw history rows -> operational (ODS) rows.

One narrow projection with a single row filter: no shuffle, so the scan,
filter and conform run as one codegen stage and scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.functions.columns import default_number, default_string, strict_date
from bondmart.schema import (
    DATE_FIELDS,
    FIELD_NAMES,
    NUMBER_FIELDS,
    ODS_COLUMNS,
    TEXT_FIELDS,
)


def require_tradedate(raw: DataFrame) -> DataFrame:
    """Keep raw rows that carry a trading date (the empty string is not null)."""
    return raw.where(F.col("TRADEDATE").isNotNull())


def default_strings(raw: DataFrame) -> DataFrame:
    """The six text fields, lower-cased, with null replaced by ``''``."""
    return raw.select(*[default_string(n).alias(n.lower()) for n in TEXT_FIELDS])


def default_numbers(raw: DataFrame) -> DataFrame:
    """The twenty numeric fields, lower-cased, with null replaced by 0."""
    return raw.select(*[default_number(n).alias(n.lower()) for n in NUMBER_FIELDS])


def cast_dates(raw: DataFrame) -> DataFrame:
    """The three date fields read strictly as dates; null stays null."""
    return raw.select(*[strict_date(n).alias(n.lower()) for n in DATE_FIELDS])


def stamp_load_date(raw: DataFrame) -> DataFrame:
    """Each raw row's id and trading day with its processing day attached."""
    return raw.select(
        F.col("SECID").alias("secid"),
        F.col("TRADEDATE").alias("tradedate"),
        F.col("load_date").alias("trade_session_date"),
    )


def conform_column(name: str):
    if name in TEXT_FIELDS:
        return default_string(name).alias(name.lower())
    if name in DATE_FIELDS:
        return strict_date(name).alias(name.lower())
    return default_number(name).alias(name.lower())


def ods_conform(raw: DataFrame, load_date=None) -> DataFrame:
    """Conform raw rows into the 30 operational columns.

    Rows without a trading date are dropped; every other row gives exactly
    one row. Text nulls become ``''``, numeric nulls 0, the three date fields
    are read strictly, ``extra`` is discarded and the landing day becomes
    ``trade_session_date`` (or ``load_date`` when one is given).
    """
    stamp = F.col("load_date") if load_date is None else F.lit(load_date).cast("date")
    return require_tradedate(raw).select(
        *[conform_column(n) for n in FIELD_NAMES],
        stamp.alias("trade_session_date"),
    ).select(*ODS_COLUMNS)

