"""Jobs over the landed raw layer: conform it, slice it, and check it.

Each job reads the tables of the warehouse folder ``root`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmart.operators import conform, marts, quality, scope
from bondmart.sources.tables import raw_scan as read_raw_day
from bondmart.sources.tables import read_table, table_path

RAW_SCAN_DAY = "2024-10-01"
SCOPE_BOARD = "TQOB"
SCOPE_FROM = "2024-09-02"
SCOPE_TILL = "2024-09-30"
GATE_FROM = "2024-08-24"
GATE_TILL = "2024-12-20"

# Conformed operational rows of the raw layer, in the operational column order.
CONFORMED_ROWS_SQL = """
SELECT
  coalesce(BOARDID, '') AS boardid,
  CAST(TRADEDATE AS DATE) AS tradedate,
  coalesce(SHORTNAME, '') AS shortname,
  coalesce(SECID, '') AS secid,
  coalesce(NUMTRADES, 0) AS numtrades,
  coalesce(VALUE, 0) AS value,
  coalesce(LOW, 0) AS low,
  coalesce(HIGH, 0) AS high,
  coalesce(CLOSE, 0) AS close,
  coalesce(LEGALCLOSEPRICE, 0) AS legalcloseprice,
  coalesce(ACCINT, 0) AS accint,
  coalesce(WAPRICE, 0) AS waprice,
  coalesce(YIELDCLOSE, 0) AS yieldclose,
  coalesce(OPEN, 0) AS open,
  coalesce(VOLUME, 0) AS volume,
  coalesce(MARKETPRICE2, 0) AS marketprice2,
  coalesce(MARKETPRICE3, 0) AS marketprice3,
  coalesce(MP2VALTRD, 0) AS mp2valtrd,
  coalesce(MARKETPRICE3TRADESVALUE, 0) AS marketprice3tradesvalue,
  CAST(MATDATE AS DATE) AS matdate,
  coalesce(DURATION, 0) AS duration,
  coalesce(YIELDATWAP, 0) AS yieldatwap,
  coalesce(COUPONPERCENT, 0) AS couponpercent,
  coalesce(COUPONVALUE, 0) AS couponvalue,
  CAST(LASTTRADEDATE AS DATE) AS lasttradedate,
  coalesce(FACEVALUE, 0) AS facevalue,
  coalesce(CURRENCYID, '') AS currencyid,
  coalesce(FACEUNIT, '') AS faceunit,
  coalesce(TRADINGSESSION, '') AS tradingsession,
  load_date AS trade_session_date
FROM raw_history
WHERE TRADEDATE IS NOT NULL
"""

REQUIRED_TRADEDATE_SQL = "SELECT * FROM raw_history WHERE TRADEDATE IS NOT NULL"

DEFAULT_STRINGS_SQL = """
SELECT coalesce(BOARDID, '') AS boardid, coalesce(SHORTNAME, '') AS shortname,
       coalesce(SECID, '') AS secid, coalesce(CURRENCYID, '') AS currencyid,
       coalesce(FACEUNIT, '') AS faceunit, coalesce(TRADINGSESSION, '') AS tradingsession
FROM raw_history
"""

DEFAULT_NUMBERS_SQL = """
SELECT coalesce(NUMTRADES, 0) AS numtrades, coalesce(VALUE, 0) AS value,
       coalesce(LOW, 0) AS low, coalesce(HIGH, 0) AS high, coalesce(CLOSE, 0) AS close,
       coalesce(LEGALCLOSEPRICE, 0) AS legalcloseprice, coalesce(ACCINT, 0) AS accint,
       coalesce(WAPRICE, 0) AS waprice, coalesce(YIELDCLOSE, 0) AS yieldclose,
       coalesce(OPEN, 0) AS open, coalesce(VOLUME, 0) AS volume,
       coalesce(MARKETPRICE2, 0) AS marketprice2, coalesce(MARKETPRICE3, 0) AS marketprice3,
       coalesce(MP2VALTRD, 0) AS mp2valtrd,
       coalesce(MARKETPRICE3TRADESVALUE, 0) AS marketprice3tradesvalue,
       coalesce(DURATION, 0) AS duration, coalesce(YIELDATWAP, 0) AS yieldatwap,
       coalesce(COUPONPERCENT, 0) AS couponpercent, coalesce(COUPONVALUE, 0) AS couponvalue,
       coalesce(FACEVALUE, 0) AS facevalue
FROM raw_history
"""

CAST_DATES_SQL = """
SELECT CAST(TRADEDATE AS DATE) AS tradedate, CAST(MATDATE AS DATE) AS matdate,
       CAST(LASTTRADEDATE AS DATE) AS lasttradedate
FROM raw_history
"""

STAMPED_ROWS_SQL = """
SELECT SECID AS secid, TRADEDATE AS tradedate, load_date AS trade_session_date FROM raw_history
"""

# The daily fact computed from every conformed raw row.
RAW_FACT_SQL = f"""
SELECT tradedate, secid,
       CAST(coalesce(sum(numtrades), 0) AS BIGINT) AS numtrades,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(value), 0) AS DECIMAL(30,6)) AS value,
       min(low) AS low, max(high) AS high,
       CAST(sum(close) AS DOUBLE) / count(close) AS close_avg,
       CAST(sum(yieldclose) AS DOUBLE) / count(yieldclose) AS yieldclose_avg
FROM ({CONFORMED_ROWS_SQL}) AS conformed
GROUP BY tradedate, secid
"""

RAW_DAY_SQL = f"SELECT * FROM raw_history WHERE load_date = DATE '{RAW_SCAN_DAY}'"

SCOPED_HISTORY_SQL = f"""
SELECT * FROM raw_history
WHERE BOARDID = '{SCOPE_BOARD}' AND load_date BETWEEN DATE '{SCOPE_FROM}' AND DATE '{SCOPE_TILL}'
"""

RAW_COUNT_GATE_SQL = f"""
SELECT CAST(d.load_date AS DATE) AS load_date,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       coalesce(c.n, 0) > 0 AS loadable
FROM (SELECT unnest(generate_series(DATE '{GATE_FROM}', DATE '{GATE_TILL}', INTERVAL 1 DAY))
      AS load_date) AS d
LEFT JOIN (SELECT load_date, count(*) AS n FROM raw_history GROUP BY load_date) AS c
  ON c.load_date = CAST(d.load_date AS DATE)
"""

LATE_ROW_DAYS_SQL = """
SELECT load_date, CAST(TRADEDATE AS DATE) AS tradedate, count(*) AS rows,
       count(DISTINCT coalesce(SECID, chr(0) || 'null')) AS bonds
FROM raw_history
WHERE TRADEDATE IS NOT NULL AND CAST(TRADEDATE AS DATE) <> load_date
GROUP BY 1, 2
"""

RAW_QUALITY_SQL = """
WITH per_day AS (
  SELECT load_date, count(*) AS rows,
         count(*) FILTER (WHERE TRADEDATE IS NULL) AS no_tradedate,
         count(*) FILTER (WHERE SECID IS NULL) AS null_secid,
         count(*) FILTER (WHERE SECID = '') AS empty_secid,
         count(*) FILTER (WHERE TRADEDATE IS NOT NULL
                            AND TRADEDATE <> strftime(load_date, '%Y-%m-%d')) AS late
  FROM raw_history GROUP BY load_date),
distinct_rows AS (
  SELECT load_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_history) GROUP BY load_date)
SELECT p.load_date, p.rows, p.no_tradedate, p.null_secid, p.empty_secid, p.late,
       p.rows - d.n AS repeats
FROM per_day AS p JOIN distinct_rows AS d USING (load_date)
"""

UNKNOWN_FIELD_PROFILE_SQL = """
SELECT field, count(*) AS rows, count(DISTINCT load_date) AS days,
       min(load_date) AS first_date, max(load_date) AS last_date
FROM (SELECT unnest(map_keys(extra)) AS field, load_date FROM raw_history)
GROUP BY field
"""


def raw_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_history")


def require_tradedate(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that carry a trading date; the only row filter of the load."""
    return conform.require_tradedate(raw_history(spark, root))


def default_strings(spark: SparkSession, root: str) -> DataFrame:
    """The six text fields of every raw row with nulls as ``''``."""
    return conform.default_strings(raw_history(spark, root))


def default_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty numeric fields of every raw row with nulls as 0."""
    return conform.default_numbers(raw_history(spark, root))


def cast_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three date fields of every raw row, read strictly."""
    return conform.cast_dates(raw_history(spark, root))


def stamp_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row's id and trading day with its landing day as load date."""
    return conform.stamp_load_date(raw_history(spark, root))


def ods_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row in the 30-column operational layout."""
    return conform.ods_conform(raw_history(spark, root))


def raw_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily bond fact computed straight from the whole raw layer."""
    return marts.fct_bond_day(conform.ods_conform(raw_history(spark, root)))


def raw_scan(spark: SparkSession, root: str, day: str = RAW_SCAN_DAY) -> DataFrame:
    """One landing day of the raw layer (partition-pruned read)."""
    return read_raw_day(spark, table_path(root, "raw_history"), day)


def history_scope(
    spark: SparkSession,
    root: str,
    board: str = SCOPE_BOARD,
    start: str = SCOPE_FROM,
    end: str = SCOPE_TILL,
) -> DataFrame:
    """Stored history of one board over a landing-day range."""
    return scope.history_scope(raw_history(spark, root), board, start, end)


def raw_count_gate(
    spark: SparkSession, root: str, start: str = GATE_FROM, end: str = GATE_TILL
) -> DataFrame:
    """Raw row count per requested landing day, and whether it can be loaded."""
    return quality.raw_count_gate(raw_history(spark, root), start, end)


def late_row_days(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows landed on a day other than their trading day, per pair of days."""
    return quality.late_row_days(raw_history(spark, root))


def raw_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows, missing trading days and ids, late rows, exact repeats."""
    return quality.raw_quality_by_day(raw_history(spark, root))


def unknown_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often, and on which days, each field outside the declared 29 appears."""
    return quality.unknown_field_profile(raw_history(spark, root))
