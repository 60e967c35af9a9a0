"""Market reports over the operational table: the busiest bonds and the yield curve of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondmart.operators.marts import fct_bond_day, require_secid

DAYS_PER_YEAR = 365.25
DEFAULT_BOARD = "TQOB"


def top_turnover(ods: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bonds with the highest turnover on each trading day (ties by id).

    Ranks the daily fact, which has one row per bond and day; the empty id
    is not a bond and is left out. ``row_number() <= k`` runs as a group
    limit, so each partition forwards at most ``k`` rows per day.
    """
    daily = fct_bond_day(ods).where(F.col("secid") != F.lit(""))
    order = Window.partitionBy("tradedate").orderBy(F.col("value").desc(), F.col("secid"))
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("tradedate", "rank", "secid", "value", "numtrades", "volume", "close_avg")
    )


def yield_curve(ods: DataFrame) -> DataFrame:
    """Per trading day and whole years to maturity: traded bonds, turnover, weighted yield.

    Only rows with trades and a maturity date count (a no-trade row's zero
    yield is a load default, not a quote). The yield at close is weighted by
    turnover; products and sums are exact decimals, divided once as doubles.
    """
    traded = ods.where(
        (F.col("numtrades") > 0) & F.col("matdate").isNotNull() & (F.col("secid") != F.lit(""))
    )
    years = F.floor(F.datediff("matdate", "tradedate") / F.lit(DAYS_PER_YEAR)).cast("int")
    weighted = F.col("yieldclose").cast("decimal(16,6)") * F.col("value")
    return (
        traded.groupBy("tradedate", years.alias("years_to_maturity"))
        .agg(
            F.count_distinct("secid").alias("bonds"),
            F.sum("value").cast("decimal(30,6)").alias("value"),
            F.try_divide(F.sum(weighted).cast("double"), F.sum("value").cast("double")).alias(
                "yield_weighted"
            ),
        )
    )


def monthly_prices(history: DataFrame) -> DataFrame:
    """Per bond and calendar month: first, last and prior month's last price, range and turnover.

    ``history`` has operational columns. Rows without volume hold load defaults as prices and
    do not count. A day's price is the mean of ``waprice`` weighted by volume; sums stay exact
    decimals until the division. The month before is the bond's latest one with trades.
    """
    traded = history.where((F.col("secid") != F.lit("")) & (F.col("volume") > 0))
    days = traded.groupBy("secid", "tradedate").agg(
        F.sum(F.col("waprice") * F.col("volume")).alias("paid"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        F.sum("value").cast("decimal(30,6)").alias("value"),
    )
    price = F.col("paid").cast("double") / F.col("volume")
    months = (
        days.withColumn("price", price)
        .groupBy("secid", F.trunc("tradedate", "month").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.min_by("price", "tradedate").alias("first_price"),
            F.max_by("price", "tradedate").alias("last_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").alias("volume"),
            F.sum("value").cast("decimal(30,6)").alias("value"),
        )
    )
    prior = F.lag("last_price").over(Window.partitionBy("secid").orderBy("month"))
    return months.select(
        "secid", "month", "days", "first_price", "last_price", prior.alias("prior_price"),
        "low", "high", "volume", "value",
    )


def numbered_days(history: DataFrame) -> DataFrame:
    """(tradedate, day): the market days of ``history`` in order. Only distinct days are ordered."""
    days = history.select("tradedate").distinct()
    return days.withColumn("day", F.row_number().over(Window.orderBy("tradedate")))


def history_gaps(history: DataFrame, board: str = DEFAULT_BOARD) -> DataFrame:
    """Spells of market days without a row of a bond that has rows before and after them.

    Only rows of ``board`` count, for bonds and for market days. A bond's days are compared
    one with the next, by number, so days on which nothing traded neither count nor divide.
    """
    rows = require_secid(history).where(F.col("boardid") == board).select("secid", "tradedate").distinct()
    days = numbered_days(rows)
    before = F.lag("day").over(Window.partitionBy("secid").orderBy("day"))
    gaps = rows.join(days, "tradedate").withColumn("before", before).where(F.col("day") - F.col("before") > 1)
    first, last = (days.select(F.col("tradedate").alias(name), F.col("day").alias(f"{name}_day")) for name in ("gap_from", "gap_till"))
    return (
        gaps.join(first, F.col("gap_from_day") == F.col("before") + 1)
        .join(last, F.col("gap_till_day") == F.col("day") - 1)
        .select("secid", "gap_from", "gap_till", (F.col("day") - F.col("before") - 1).cast("long").alias("days"))
    )


def valuation_prices(history: DataFrame) -> DataFrame:
    """A price for every bond and market day: that of the latest day on which the bond traded.

    A day's price is the mean of ``waprice`` weighted by volume, over rows with volume. Prices
    run from a bond's first trade to its last row of any kind; ``age`` counts the market days
    since the price was made. Each price is repeated until the next, so no search is needed.
    """
    rows, traded = require_secid(history), F.col("volume") > 0
    days = numbered_days(rows)
    daily = rows.groupBy("secid", "tradedate").agg(
        F.sum(F.when(traded, F.col("waprice") * F.col("volume"))).cast("double").alias("paid"),
        F.sum(F.when(traded, F.col("volume"))).alias("units"),
    )
    bond = Window.partitionBy("secid")
    priced = daily.join(days, "tradedate").withColumn("last", F.max("day").over(bond)).where("units IS NOT NULL")
    until = F.coalesce(F.lead("day").over(bond.orderBy("day")) - 1, F.col("last"))
    held = priced.select(
        "secid", (F.col("paid") / F.col("units")).alias("price"), F.col("tradedate").alias("price_date"),
        F.col("day").alias("from"), until.alias("until"),
    )
    return (
        held.withColumn("day", F.explode(F.sequence("from", "until"))).join(days, "day")
        .select("tradedate", "secid", "price", "price_date", (F.col("day") - F.col("from")).cast("long").alias("age"))
    )


#: Sums of squares up to this are rounding errors of a shape that is zero.
NO_SHAPE = 1e-24

#: Years to maturity at which the curve's hump lies, divided by about 1.8.
CURVE_DECAY = 1.37


def yield_curve_spreads(history: DataFrame, decay: float = CURVE_DECAY) -> DataFrame:
    """How far each bond trades from a smooth yield curve of its day and currency.

    A bond's yield and term in years are means weighted by volume. The curve has the
    Nelson-Siegel form, a level, a slope and a hump, fitted by least squares with each bond
    counting once. The three shapes are made orthogonal one after the other, so the fit is a sum
    of three projections; a shape that the others already span, as with few different terms,
    adds nothing. Groups of under four bonds have no curve.
    """
    rows = require_secid(history).where((F.col("volume") > 0) & (F.col("duration") > 0))
    units = F.col("volume").cast("double")
    bonds = rows.groupBy("tradedate", "faceunit", "secid").agg(
        (F.sum(F.col("yieldatwap").cast("double") * units) / F.sum(units)).alias("yield"),
        (F.sum(F.col("duration").cast("double") / 365.25 * units) / F.sum(units)).alias("term"),
    )
    group = Window.partitionBy("tradedate", "faceunit")
    scaled = F.col("term") / decay
    slope = -F.expm1(-scaled) / scaled
    shaped = bonds.withColumn("slope", slope).withColumn("hump", F.col("slope") - F.exp(-scaled))

    def without(column: str, shape: str) -> Column:
        """What is left of ``column`` when its projection on ``shape`` is taken away."""
        size = F.sum(F.col(shape) * F.col(shape)).over(group)
        share = F.sum(F.col(column) * F.col(shape)).over(group) / F.when(size > NO_SHAPE, size)
        return F.col(column) - F.coalesce(share, F.lit(0.0)) * F.col(shape)

    level = {name: F.col(name) - F.avg(name).over(group) for name in ("slope", "hump")}
    left = shaped.withColumn("spread", F.col("yield") - F.avg("yield").over(group)).withColumns(level)
    left = left.withColumns({"spread": without("spread", "slope"), "hump": without("hump", "slope")})
    left = left.withColumn("spread", without("spread", "hump"))
    spread = F.when(F.count("*").over(group) >= 4, F.col("spread"))
    return left.select("tradedate", "faceunit", "secid", "yield", "term", spread.alias("spread")).select(
        "tradedate", "faceunit", "secid", "yield", "term", (F.col("yield") - F.col("spread")).alias("fitted"), "spread"
    )
