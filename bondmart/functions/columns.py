"""Column expressions for conforming history rows.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bondmart.schema import raw_type

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def default_string(name: str) -> Column:
    """Null becomes the empty string; any other text is kept exactly."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def default_number(name: str) -> Column:
    """Null becomes zero of the field's declared type; other values are kept.

    The value is cast to its declared type first and defaulted second, so a
    text value can never be compared with a numeric default.
    """
    dtype = raw_type(name)
    zero = F.lit(0).cast(dtype)
    return F.coalesce(F.col(name).cast(dtype), zero)


def strict_date(name: str) -> Column:
    """Read ``YYYY-MM-DD`` text as a date; null stays null.

    Any other text (``''``, ``2025``, ``0000-00-00``, ``2024-02-30``) fails
    the job rather than silently becoming null.
    """
    text = F.col(name)
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(text.rlike(ISO_DATE), F.to_date(text, "yyyy-MM-dd"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {name}: '"), text, F.lit("'")))
        )
    )


def resolve_processing_date(flow: Column, run_ts: Column, target_date: Column) -> Column:
    """The processing day of a run.

    A mart run with a non-empty ``target_date`` processes that day (text
    other than ``YYYY-MM-DD`` fails the job); every other run processes the
    UTC calendar day before it fired.
    """
    explicit = (flow == F.lit("marts")) & target_date.isNotNull() & (target_date != F.lit(""))
    strict = (
        F.when(target_date.rlike(ISO_DATE), F.to_date(target_date, "yyyy-MM-dd"))
        .otherwise(
            F.raise_error(F.concat(F.lit("malformed target_date: '"), target_date, F.lit("'")))
        )
    )
    # From epoch seconds, so the session's time zone plays no part.
    previous_day = F.date_from_unix_date((F.floor(F.unix_seconds(run_ts) / 86400) - 1).cast("int"))
    return F.when(explicit, strict).otherwise(previous_day)


def in_days(column: str, days: list) -> Column:
    """``column`` in ``days``, with their range as well so Parquet can skip row groups.

    ``days`` must not be empty. Both parts reach the scan as pushed filters:
    the range prunes row groups by their min/max statistics, and the list
    keeps the days between the ends that were not asked for.
    """
    col = F.col(column)
    return col.between(F.lit(min(days)), F.lit(max(days))) & col.isin(days)
