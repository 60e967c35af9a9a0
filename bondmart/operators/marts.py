"""The two marts: the bond dimension and the daily bond fact.

Every aggregate here is decomposable, so Spark computes it as a partial
aggregate on each input partition, shuffles one row per key and partition,
and finishes it after the exchange. A hot bond therefore costs no more
shuffle than any other bond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondmart.schema import AMOUNT_SUM, DIM_COLUMNS, FACT_COLUMNS


def require_secid(ods: DataFrame) -> DataFrame:
    """Operational rows with a non-empty id (blank-only ids are not empty)."""
    return ods.where(F.col("secid").isNotNull() & (F.col("secid") != F.lit("")))


def distinct_secids(ods: DataFrame) -> DataFrame:
    """Distinct valid ids of the operational table, compared as exact text."""
    return require_secid(ods).select("secid").distinct()


def dim_bond(ods: DataFrame) -> DataFrame:
    """Distinct (secid, shortname, matdate, facevalue, currencyid, faceunit).

    An id whose attributes changed keeps one row per version; nulls compare
    equal, as ``distinct`` does.
    """
    return require_secid(ods).select(*DIM_COLUMNS).distinct()


def dim_retain(dim: DataFrame, ods: DataFrame) -> DataFrame:
    """Existing dimension rows whose id does not occur among the valid ids.

    An anti join: the id side is one row per bond, so AQE broadcasts it
    when its measured size is small and falls back to a shuffle otherwise.
    Rows whose own id is null or empty never match and always stay.
    """
    return dim.join(distinct_secids(ods), on="secid", how="left_anti").select(*DIM_COLUMNS)


def dim_upsert(dim: DataFrame, ods: DataFrame) -> DataFrame:
    """New dimension: retained rows plus freshly built rows, as distinct tuples.

    Built rows are distinct already and share no id with the retained ones
    (those ids are absent from the operational table, or null or empty), so
    only the small retained side is deduplicated and the built tuples are
    shuffled once. The ids to replace cost a scan of the id column alone.
    """
    return dim_retain(dim, ods).distinct().unionByName(dim_bond(ods))


def fct_bond_day(ods: DataFrame) -> DataFrame:
    """Daily bond fact: one row per (tradedate, secid).

    Sums of trades, units and turnover, the lowest ``low`` and highest
    ``high``, and the unweighted means of ``close`` and ``yieldclose``.
    Zeros that replaced nulls on load count as values. The means divide the
    exact decimal sum by the row count, so they do not depend on the order
    in which partial sums are combined.
    """
    return (
        ods.groupBy("tradedate", "secid")
        .agg(
            F.coalesce(F.sum("numtrades"), F.lit(0).cast("bigint")).alias("numtrades"),
            F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("volume"),
            F.coalesce(F.sum("value"), F.lit(0).cast(AMOUNT_SUM)).cast(AMOUNT_SUM).alias("value"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.try_divide(F.sum("close").cast("double"), F.count("close")).alias("close_avg"),
            F.try_divide(F.sum("yieldclose").cast("double"), F.count("yieldclose")).alias(
                "yieldclose_avg"
            ),
        )
        .select(*FACT_COLUMNS)
    )


def day_slice(ods: DataFrame, column: str, day) -> DataFrame:
    """Rows of one day by ``column`` (tradedate for the fact, load date for audits)."""
    return ods.where(F.col(column) == F.lit(day).cast("date"))


def dim_history(ods: DataFrame) -> DataFrame:
    """Every version of a bond's attributes with the days it held.

    On each trading day the most frequent attributes count, ties going to those that sort
    last. Neighbouring days with equal attributes are one version; it ends the day before the
    next begins. Windows run over one row per bond and day, however often a bond trades.
    """
    attributes = DIM_COLUMNS[1:]
    counts = require_secid(ods).groupBy(*DIM_COLUMNS, "tradedate").agg(F.count("*").alias("n"))
    days = counts.groupBy("secid", "tradedate").agg(F.max(F.struct("n", F.struct(*attributes).alias("held"))).alias("most"))
    in_order = Window.partitionBy("secid").orderBy("tradedate")
    held = days.select("secid", "tradedate", "most.held")
    starts = held.withColumn("before", F.lag("held").over(in_order)).where(~F.col("held").eqNullSafe(F.col("before")))
    return starts.select(
        "secid", "held.*", F.col("tradedate").alias("valid_from"),
        F.date_sub(F.lead("tradedate").over(in_order), 1).alias("valid_to"),
    )


def update_history(versions: DataFrame, fresh: DataFrame) -> DataFrame:
    """The dated dimension ``versions``, brought up to date with the dated versions ``fresh`` of some bonds.

    A bond's fresh versions replace all that begin on or after its first fresh day; an older one
    still valid then ends the day before. If that one has the attributes of the first fresh
    version, both are one. Other bonds stay as they are. Everything about a bond is worked out
    in one window, so the dimension is shuffled once.
    """
    attributes, bond = DIM_COLUMNS[1:], Window.partitionBy("secid")
    rows = versions.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
    rows = rows.withColumn("since", F.min(F.when(F.col("fresh"), F.col("valid_from"))).over(bond))
    eve, older = F.date_sub("since", 1), ~F.col("fresh") & F.col("since").isNotNull()
    rows = rows.where(F.col("fresh") | F.col("since").isNull() | (F.col("valid_from") < F.col("since")))
    ends = older & (F.col("valid_to").isNull() | (F.col("valid_to") > eve))
    rows = rows.withColumn("valid_to", F.when(ends, eve).otherwise(F.col("valid_to")))
    is_last, is_first = older & (F.col("valid_to") == eve), F.col("fresh") & (F.col("valid_from") == F.col("since"))
    version = F.struct("valid_from", F.struct(*attributes).alias("held"))
    rows = rows.withColumn("last", F.max(F.when(is_last, version)).over(bond))
    rows = rows.withColumn("first", F.max(F.when(is_first, version)).over(bond))
    one = F.col("last").isNotNull() & F.col("last.held").eqNullSafe(F.col("first.held"))
    merged = one & is_last & (F.col("valid_from") == F.col("last.valid_from"))
    start = F.when(one & is_first, F.col("last.valid_from")).otherwise(F.col("valid_from"))
    return rows.where(~F.coalesce(merged, F.lit(False))).select(*DIM_COLUMNS, start.alias("valid_from"), "valid_to")


def fact_with_valid_dim(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact row with the dimension version that was valid on its trading day.

    A version holds from ``valid_from`` to ``valid_to``, both included, or without end. Where
    versions overlap the latest start counts; without a valid one the attributes are null.
    The version is chosen on the two key columns alone, so no fact row is lost or repeated.
    """
    attributes = [*DIM_COLUMNS[1:], "valid_from", "valid_to"]
    held = versions.select(F.col("secid").alias("of"), F.struct(*attributes).alias("version"))
    holds = (
        (F.col("secid") == F.col("of"))
        & (F.col("version.valid_from") <= F.col("tradedate"))
        & (F.col("version.valid_to").isNull() | (F.col("version.valid_to") >= F.col("tradedate")))
    )
    valid = (
        fact.select("tradedate", "secid").distinct().join(held, holds)
        .groupBy("tradedate", "secid").agg(F.max_by("version", "version.valid_from").alias("version"))
    )
    return fact.join(valid, ["tradedate", "secid"], "left").select(
        *FACT_COLUMNS, *[F.col("version")[name].alias(name) for name in attributes]
    )
