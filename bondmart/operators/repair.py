"""Finding load dates whose operational rows are not what their raw rows give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.operators.conform import ods_conform
from bondmart.operators.marts import fct_bond_day
from bondmart.schema import FACT_COLUMNS, ODS_COLUMNS

MEANS = ("close_avg", "yieldclose_avg")
#: Relative difference from which two means count as different.
TOLERANCE = 1e-9


def compared_days(raw: DataFrame, ods: DataFrame) -> DataFrame:
    """(trade_session_date, raw_rows, ods_rows, differs, repeated) for every load date that ``raw`` has.

    Both sides are compared as bags of whole rows, nulls being equal. ``differs`` says that the
    bags are not the same; ``repeated``, that a conformed row occurs more often in ``ods`` than
    in ``raw``, as after a load that ran twice. Repeats are counted before the shuffle.
    """
    days = raw.select(F.col("load_date").alias("trade_session_date")).distinct()
    sides = [
        ods_conform(raw).withColumn("side", F.lit(1)),
        ods.join(days, "trade_session_date", "left_semi").withColumn("side", F.lit(0)),
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*ODS_COLUMNS).agg(
        F.sum("side").alias("in_raw"), F.sum(1 - F.col("side")).alias("in_ods")
    )
    found = counts.groupBy("trade_session_date").agg(
        F.sum("in_raw").alias("raw_rows"), F.sum("in_ods").alias("ods_rows"),
        F.bool_or(F.col("in_raw") != F.col("in_ods")).alias("differs"),
        F.bool_or((F.col("in_raw") > 0) & (F.col("in_ods") > F.col("in_raw"))).alias("repeated"),
    )
    return found


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each (tradedate, secid) whose fact differs between two operational tables, with both facts."""
    measures = FACT_COLUMNS[2:]

    def fact(rows: DataFrame, label: str) -> DataFrame:
        names = {m: f"{label}_{m}" for m in measures}
        return fct_bond_day(rows).withColumnsRenamed(names).withColumn(f"in_{label}", F.lit(True))

    both = fact(before, "before").join(fact(after, "after"), ["tradedate", "secid"], "full")
    same = F.col("in_before").isNotNull() & F.col("in_after").isNotNull()
    for m in measures:
        old, new = F.col(f"before_{m}"), F.col(f"after_{m}")
        close = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new)) if m in MEANS else F.lit(False)
        same &= old.eqNullSafe(new) | F.coalesce(close, F.lit(False))
    return both.where(~same).select("tradedate", "secid", *[f"{side}_{m}" for side in ("before", "after") for m in measures])
