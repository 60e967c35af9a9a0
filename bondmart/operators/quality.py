"""Data-quality and audit reports over the raw layer, the operational table and the marts.

Counting exact repeats is the one expensive question here: collapsing whole
rows would shuffle every column of every row. ``row_profile`` first
shuffles only an 8-byte fingerprint per row; rows whose fingerprint is unique
in their group are distinct without further work, and only the rows that
share a fingerprint are compared column by column, found through a broadcast
of the shared fingerprints when their count is within a set bound. The
result is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.functions.columns import strict_date
from bondmart.operators.conform import ods_conform
from bondmart.operators.marts import dim_bond, fct_bond_day, require_secid
from bondmart.schema import FACT_COLUMNS, ODS_COLUMNS


def comparable(df: DataFrame, name: str) -> Column:
    """A column in a form that can be grouped and hashed (maps become sorted entries)."""
    dtype = df.schema[name].dataType.typeName()
    if dtype == "map":
        return F.array_sort(F.map_entries(F.col(name))).alias(name)
    return F.col(name)


def row_profile(df: DataFrame, by: str, flags: dict[str, Column] | None = None) -> DataFrame:
    """Per value of ``by``: rows, exact distinct rows (all columns, nulls equal), flag counts.

    ``flags`` maps an output name to a boolean condition; its count is the
    number of rows where the condition holds.

    Rows are counted by (key, fingerprint). Only those whose fingerprint
    occurs more than once are then compared column by column.
    """
    flags = flags or {}
    names = [c for c in df.columns if c != by]
    keyed = df.select(
        F.col(by),
        *[comparable(df, c) for c in names],
        *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in flags.items()],
    ).withColumn("_fp", F.xxhash64(*names))
    per_fp = keyed.groupBy(by, "_fp").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(name).alias(name) for name in flags]
    )
    repeated = per_fp.where(F.col("_n") > 1).select(by, "_fp")
    shared = (
        keyed.join(repeated, on=[by, "_fp"], how="left_semi")
        .select(by, *names)
        .distinct()
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    per_key = per_fp.groupBy(by).agg(
        F.sum("_n").alias("rows"),
        F.count_if(F.col("_n") == 1).alias("_unique"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )
    return per_key.join(shared, on=by, how="left").select(
        by,
        "rows",
        (F.col("_unique") + F.coalesce("_shared", F.lit(0))).cast("bigint").alias("distinct_rows"),
        *flags,
    )


def distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` with null counted as one value when present."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def raw_count_gate(raw: DataFrame, start, end) -> DataFrame:
    """Rows per requested landing day, every day of the range, and whether it is loadable."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"empty date range: {lo} > {hi}")
    spark = raw.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("load_date")
    )
    counts = (
        raw.where(F.col("load_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return days.join(counts, on="load_date", how="left").select(
        "load_date",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        (F.coalesce("rows", F.lit(0)) > 0).alias("loadable"),
    )


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def late_row_days(raw: DataFrame) -> DataFrame:
    """Raw rows whose trading day differs from their landing day, per pair of days."""
    late = (
        raw.where(F.col("TRADEDATE").isNotNull())
        .select("load_date", strict_date("TRADEDATE").alias("tradedate"), "SECID")
        .where(F.col("tradedate") != F.col("load_date"))
    )
    return late.groupBy("load_date", "tradedate").agg(
        F.count(F.lit(1)).alias("rows"), distinct_with_null("SECID").alias("bonds")
    )


def raw_quality_by_day(raw: DataFrame) -> DataFrame:
    """Per landing day: rows, rows without a trading day, null and empty ids, late rows, repeats."""
    day_text = F.date_format("load_date", "yyyy-MM-dd")
    flags = {
        "no_tradedate": F.col("TRADEDATE").isNull(),
        "null_secid": F.col("SECID").isNull(),
        "empty_secid": F.col("SECID") == F.lit(""),
        "late": F.col("TRADEDATE").isNotNull() & (F.col("TRADEDATE") != day_text),
    }
    profile = row_profile(raw, "load_date", flags)
    return profile.select(
        "load_date",
        "rows",
        *flags,
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
    )


def unknown_field_profile(raw: DataFrame) -> DataFrame:
    """Per field outside the declared 29: rows holding it, days, first and last day."""
    fields = raw.select(F.explode(F.map_keys("extra")).alias("field"), "load_date")
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("load_date").alias("days"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
    )


def load_audit(ods: DataFrame) -> DataFrame:
    """Operational rows per load date, earlier loads of the same date included."""
    return ods.groupBy("trade_session_date").agg(F.count(F.lit(1)).alias("rows"))


def repeated_loads(ods: DataFrame) -> DataFrame:
    """Per load date: all rows, and rows left after collapsing exact repeats."""
    return row_profile(ods, "trade_session_date").select(
        "trade_session_date", "rows", "distinct_rows"
    )


def ods_late_fact_days(ods: DataFrame) -> DataFrame:
    """Trading days that received rows on another load date, per pair of days."""
    return (
        ods.where(F.col("tradedate") != F.col("trade_session_date"))
        .groupBy("tradedate", "trade_session_date")
        .agg(F.count(F.lit(1)).alias("rows"), distinct_with_null("secid").alias("bonds"))
    )


def market_day_totals(ods: DataFrame) -> DataFrame:
    """Per trading day: bonds that traded, rows, and total trades, units and turnover."""
    traded = (F.col("secid") != F.lit("")) & (F.col("numtrades") > 0)
    return ods.groupBy("tradedate").agg(
        F.count_distinct(F.when(traded, F.col("secid"))).alias("bonds"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("numtrades"), F.lit(0).cast("bigint")).alias("numtrades"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("volume"),
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(30,6)"))
        .cast("decimal(30,6)")
        .alias("value"),
    )


def approx_distinct_secids(ods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid ids per trading day (HyperLogLog++, mergeable partials)."""
    return (
        require_secid(ods)
        .groupBy("tradedate")
        .agg(F.approx_count_distinct("secid", rsd).cast("bigint").alias("bonds"))
    )


def dim_id_conflicts(ods: DataFrame) -> DataFrame:
    """Ids with several dimension rows, and how many versions of each attribute."""
    return (
        dim_bond(ods)
        .groupBy("secid")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            distinct_with_null("shortname").alias("names"),
            distinct_with_null("matdate").alias("maturities"),
            distinct_with_null("facevalue").alias("facevalues"),
        )
        .where(F.col("versions") >= 2)
    )


def doubles_differ(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return ~both_null & (one_null | F.coalesce(far, F.lit(False)))


def fact_drift(stored: DataFrame, ods: DataFrame) -> DataFrame:
    """Keys where the stored fact and a fresh computation disagree: missing, stale or changed."""
    fresh = fct_bond_day(ods)
    s = stored.select(*[F.col(c).alias(f"s_{c}") if c not in ("tradedate", "secid") else c
                        for c in FACT_COLUMNS]).withColumn("_stored", F.lit(True))
    f = fresh.select(*[F.col(c).alias(f"f_{c}") if c not in ("tradedate", "secid") else c
                       for c in FACT_COLUMNS]).withColumn("_fresh", F.lit(True))
    both = s.join(f, on=["tradedate", "secid"], how="full_outer")
    exact = ["numtrades", "volume", "value", "low", "high"]
    changed = None
    for c in exact:
        diff = ~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
        changed = diff if changed is None else changed | diff
    for c in ("close_avg", "yieldclose_avg"):
        changed = changed | doubles_differ(F.col(f"s_{c}"), F.col(f"f_{c}"))
    status = (
        F.when(F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_fresh").isNull(), F.lit("stale"))
        .when(changed, F.lit("changed"))
    )
    return both.select("tradedate", "secid", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def fact_orphans(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact ids without any dimension row, with their row count and date span."""
    per_id = fact.groupBy("secid").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("tradedate").alias("first_date"),
        F.max("tradedate").alias("last_date"),
    )
    return per_id.join(dim.select("secid"), on="secid", how="left_anti")


def fact_with_dim(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact row with the attributes of every dimension row of its id (or nulls)."""
    attrs = dim.select("secid", "shortname", "matdate", "facevalue", "currencyid", "faceunit")
    return fact.join(attrs, on="secid", how="left").select(
        *FACT_COLUMNS, "shortname", "matdate", "facevalue", "currencyid", "faceunit"
    )


def load_reconciliation(raw: DataFrame, ods: DataFrame) -> DataFrame:
    """Per load date, how the operational rows differ from the conformed raw rows.

    Both sides are compared as bags of whole rows: each distinct row is counted on either
    side, so repeats cost one shuffled row for each task. ``missing`` raw rows never arrived,
    ``surplus`` operational rows have no raw row of their own; a changed row is one of each.
    """
    sides = ods_conform(raw).withColumn("expected", F.lit(1)).unionByName(
        ods.select(*ODS_COLUMNS).withColumn("expected", F.lit(0))
    )
    found = sides.groupBy(*ODS_COLUMNS).agg(
        F.sum("expected").alias("expected"), F.sum(1 - F.col("expected")).alias("stored")
    )
    days = found.groupBy(F.col("trade_session_date").alias("load_date")).agg(
        F.sum("stored").alias("ods_rows"),
        F.sum(F.greatest(F.col("expected") - F.col("stored"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("stored") - F.col("expected"), F.lit(0))).alias("surplus"),
    )
    landed = raw.groupBy("load_date").agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col("TRADEDATE").isNull()).alias("undated")
    )
    counts = ["raw_rows", "undated", "ods_rows", "missing", "surplus"]
    return landed.join(days, "load_date", "full").select(
        "load_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts]
    )
