"""Jobs over the operational table and the marts (read-only: each returns a DataFrame).

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondmart.functions.columns import resolve_processing_date
from bondmart.jobs.raw import CONFORMED_ROWS_SQL
from bondmart.operators import conform, marts, quality, reports
from bondmart.sources.tables import read_table

SLICE_DAY = "2024-08-15"

DAILY_FACT_SQL = """
SELECT tradedate, secid,
       CAST(coalesce(sum(numtrades), 0) AS BIGINT) AS numtrades,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(value), 0) AS DECIMAL(30,6)) AS value,
       min(low) AS low, max(high) AS high,
       CAST(sum(close) AS DOUBLE) / count(close) AS close_avg,
       CAST(sum(yieldclose) AS DOUBLE) / count(yieldclose) AS yieldclose_avg
FROM ods_bond
GROUP BY tradedate, secid
"""

DAY_SLICE_SQL = f"SELECT * FROM ods_bond WHERE tradedate = DATE '{SLICE_DAY}'"

VALID_ID_ROWS_SQL = "SELECT * FROM ods_bond WHERE secid IS NOT NULL AND secid <> ''"

DISTINCT_SECIDS_SQL = "SELECT DISTINCT secid FROM ods_bond WHERE secid <> ''"

DIM_BOND_SQL = """
SELECT DISTINCT secid, shortname, matdate, facevalue, currencyid, faceunit
FROM ods_bond WHERE secid <> ''
"""

DIM_RETAIN_SQL = """
SELECT * FROM dim_prior
WHERE secid IS NULL OR secid NOT IN (SELECT secid FROM ods_bond WHERE secid <> '')
"""

DIM_UPSERT_SQL = f"""
SELECT DISTINCT * FROM ({DIM_RETAIN_SQL} UNION ALL {DIM_BOND_SQL})
"""

LOAD_AUDIT_SQL = """
SELECT trade_session_date, count(*) AS rows FROM ods_bond GROUP BY trade_session_date
"""

REPEATED_LOADS_SQL = """
SELECT a.trade_session_date, a.rows, d.distinct_rows
FROM (SELECT trade_session_date, count(*) AS rows FROM ods_bond GROUP BY 1) AS a
JOIN (SELECT trade_session_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM ods_bond) GROUP BY 1) AS d USING (trade_session_date)
"""

ODS_LATE_FACT_DAYS_SQL = """
SELECT tradedate, trade_session_date, count(*) AS rows, count(DISTINCT secid) AS bonds
FROM ods_bond WHERE tradedate <> trade_session_date
GROUP BY 1, 2
"""

MARKET_DAY_TOTALS_SQL = """
SELECT tradedate,
       count(DISTINCT CASE WHEN secid <> '' AND numtrades > 0 THEN secid END) AS bonds,
       count(*) AS rows,
       CAST(coalesce(sum(numtrades), 0) AS BIGINT) AS numtrades,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(value), 0) AS DECIMAL(30,6)) AS value
FROM ods_bond GROUP BY tradedate
"""

DIM_ID_CONFLICTS_SQL = f"""
SELECT secid, count(*) AS versions,
       count(DISTINCT shortname) AS names,
       count(DISTINCT coalesce(CAST(matdate AS VARCHAR), 'null')) AS maturities,
       count(DISTINCT facevalue) AS facevalues
FROM ({DIM_BOND_SQL}) AS d
GROUP BY secid HAVING count(*) >= 2
"""

FACT_ORPHANS_SQL = """
SELECT secid, count(*) AS fact_rows, min(tradedate) AS first_date, max(tradedate) AS last_date
FROM fct_prior
WHERE secid NOT IN (SELECT secid FROM dim_prior WHERE secid IS NOT NULL)
GROUP BY secid
"""

FACT_WITH_DIM_SQL = """
SELECT f.tradedate, f.secid, f.numtrades, f.volume, f.value, f.low, f.high,
       f.close_avg, f.yieldclose_avg,
       d.shortname, d.matdate, d.facevalue, d.currencyid, d.faceunit
FROM fct_prior AS f LEFT JOIN dim_prior AS d ON f.secid = d.secid
"""

FACT_DRIFT_SQL = f"""
WITH fresh AS ({DAILY_FACT_SQL})
SELECT coalesce(s.tradedate, f.tradedate) AS tradedate, coalesce(s.secid, f.secid) AS secid,
       CASE WHEN s.secid IS NULL THEN 'missing'
            WHEN f.secid IS NULL THEN 'stale'
            ELSE 'changed' END AS status
FROM fct_prior AS s FULL OUTER JOIN fresh AS f
  ON s.tradedate = f.tradedate AND s.secid = f.secid
WHERE s.secid IS NULL OR f.secid IS NULL
   OR s.numtrades IS DISTINCT FROM f.numtrades
   OR s.volume IS DISTINCT FROM f.volume
   OR s.value IS DISTINCT FROM f.value
   OR s.low IS DISTINCT FROM f.low
   OR s.high IS DISTINCT FROM f.high
   OR abs(s.close_avg - f.close_avg) > 1e-9 * greatest(abs(s.close_avg), abs(f.close_avg))
   OR abs(s.yieldclose_avg - f.yieldclose_avg)
        > 1e-9 * greatest(abs(s.yieldclose_avg), abs(f.yieldclose_avg))
"""

RESOLVED_DATES_SQL = """
SELECT run_id,
       CASE WHEN flow = 'marts' AND target_date IS NOT NULL AND target_date <> ''
            THEN CAST(target_date AS DATE)
            ELSE CAST(timezone('UTC', run_ts) AS DATE) - INTERVAL 1 DAY END
         ::DATE AS processing_date
FROM run_requests
"""

TOP_TURNOVER_SQL = f"""
SELECT tradedate, CAST(rank AS INTEGER) AS rank, secid, value, numtrades, volume, close_avg
FROM (SELECT *, row_number() OVER (PARTITION BY tradedate ORDER BY value DESC, secid) AS rank
      FROM ({DAILY_FACT_SQL}) AS f WHERE secid <> '')
WHERE rank <= 10
"""

YIELD_CURVE_SQL = """
SELECT tradedate,
       CAST(floor(date_diff('day', tradedate, matdate) / 365.25) AS INTEGER) AS years_to_maturity,
       count(DISTINCT secid) AS bonds,
       CAST(sum(value) AS DECIMAL(30,6)) AS value,
       CAST(sum(CAST(yieldclose AS DECIMAL(10,6)) * value) AS DOUBLE)
         / CAST(sum(value) AS DOUBLE) AS yield_weighted
FROM ods_bond
WHERE numtrades > 0 AND matdate IS NOT NULL AND secid <> ''
GROUP BY 1, 2
"""

FACT_WITH_VALID_DIM_SQL = """
SELECT f.*, d.shortname, d.matdate, d.facevalue, d.currencyid, d.faceunit, d.valid_from, d.valid_to
FROM fct_prior AS f
LEFT JOIN dim_dated AS d
  ON d.secid = f.secid AND d.valid_from = (
    SELECT max(v.valid_from) FROM dim_dated AS v
    WHERE v.secid = f.secid AND v.valid_from <= f.tradedate
      AND (v.valid_to IS NULL OR v.valid_to >= f.tradedate))
"""

DIM_HISTORY_SQL = """
WITH counts AS (
  SELECT secid, shortname, matdate, facevalue, currencyid, faceunit, tradedate, count(*) AS n
  FROM ods_bond WHERE secid <> '' GROUP BY ALL),
days AS (
  SELECT * FROM counts
  QUALIFY row_number() OVER (PARTITION BY secid, tradedate ORDER BY n DESC, shortname DESC,
    matdate DESC NULLS LAST, facevalue DESC, currencyid DESC, faceunit DESC) = 1),
starts AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY secid ORDER BY tradedate)
  QUALIFY lag(tradedate) OVER w IS NULL OR lag(shortname) OVER w <> shortname
    OR lag(matdate) OVER w IS DISTINCT FROM matdate OR lag(facevalue) OVER w <> facevalue
    OR lag(currencyid) OVER w <> currencyid OR lag(faceunit) OVER w <> faceunit)
SELECT secid, shortname, matdate, facevalue, currencyid, faceunit, tradedate AS valid_from,
       CAST(lead(tradedate) OVER (PARTITION BY secid ORDER BY tradedate) - 1 AS DATE) AS valid_to
FROM starts
"""

MONTHLY_PRICES_SQL = f"""
WITH days AS (
  SELECT secid, tradedate, CAST(sum(waprice * volume) AS DOUBLE) / sum(volume) AS price,
         min(low) AS low, max(high) AS high, sum(volume) AS volume, sum(value) AS value
  FROM (SELECT * FROM ods_bond UNION ALL BY NAME {CONFORMED_ROWS_SQL}) AS history
  WHERE secid <> '' AND volume > 0 GROUP BY secid, tradedate),
months AS (
  SELECT secid, CAST(date_trunc('month', tradedate) AS DATE) AS month, count(*) AS days,
         arg_min(price, tradedate) AS first_price, arg_max(price, tradedate) AS last_price,
         min(low) AS low, max(high) AS high, CAST(sum(volume) AS BIGINT) AS volume,
         CAST(sum(value) AS DECIMAL(30,6)) AS value
  FROM days GROUP BY 1, 2)
SELECT secid, month, days, first_price, last_price,
       lag(last_price) OVER (PARTITION BY secid ORDER BY month) AS prior_price,
       low, high, volume, value
FROM months
"""

LANDED_ROWS_SQL = "(SELECT * FROM raw_loaded UNION ALL BY NAME SELECT * FROM raw_history)"

LOAD_RECONCILIATION_SQL = f"""
WITH conformed AS ({CONFORMED_ROWS_SQL.replace("FROM raw_history", f"FROM {LANDED_ROWS_SQL} AS landed")}),
lost AS (SELECT trade_session_date AS day, count(*) AS n
         FROM (SELECT * FROM conformed EXCEPT ALL SELECT * FROM ods_bond) AS a GROUP BY 1),
extra AS (SELECT trade_session_date AS day, count(*) AS n
          FROM (SELECT * FROM ods_bond EXCEPT ALL SELECT * FROM conformed) AS a GROUP BY 1),
landed AS (SELECT load_date AS day, count(*) AS n, count(*) - count(TRADEDATE) AS undated
           FROM {LANDED_ROWS_SQL} AS a GROUP BY 1),
stored AS (SELECT trade_session_date AS day, count(*) AS n FROM ods_bond GROUP BY 1)
SELECT day AS load_date, coalesce(landed.n, 0) AS raw_rows, coalesce(undated, 0) AS undated,
       coalesce(stored.n, 0) AS ods_rows, coalesce(lost.n, 0) AS missing, coalesce(extra.n, 0) AS surplus
FROM landed FULL JOIN stored USING (day) LEFT JOIN lost USING (day) LEFT JOIN extra USING (day)
"""


def ods_bond(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ods_bond")


def fct_bond_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily bond fact over the whole operational table."""
    return marts.fct_bond_day(ods_bond(spark, root))


def day_slice(spark: SparkSession, root: str, day: str = SLICE_DAY) -> DataFrame:
    """All operational rows of one trading day, whatever their load date."""
    return marts.day_slice(ods_bond(spark, root), "tradedate", day)


def require_secid(spark: SparkSession, root: str) -> DataFrame:
    """Operational rows with a non-empty id, the input of the dimension."""
    return marts.require_secid(ods_bond(spark, root))


def distinct_secids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid ids of the whole operational table."""
    return marts.distinct_secids(ods_bond(spark, root))


def dim_bond(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows built from the whole operational table."""
    return marts.dim_bond(ods_bond(spark, root))


def dim_retain(spark: SparkSession, root: str) -> DataFrame:
    """Existing dimension rows that the next upsert keeps."""
    return marts.dim_retain(read_table(spark, root, "dim_prior"), ods_bond(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Operational rows per load date."""
    return quality.load_audit(ods_bond(spark, root))


def repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: rows and distinct rows, to spot days appended twice."""
    return quality.repeated_loads(ods_bond(spark, root))


def ods_late_fact_days(spark: SparkSession, root: str) -> DataFrame:
    """Trading days that received rows under another load date."""
    return quality.ods_late_fact_days(ods_bond(spark, root))


def market_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide totals per trading day."""
    return quality.market_day_totals(ods_bond(spark, root))


def approx_distinct_secids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct valid ids per trading day (within 5%)."""
    return quality.approx_distinct_secids(ods_bond(spark, root))


def dim_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids with more than one dimension row and their attribute versions."""
    return quality.dim_id_conflicts(ods_bond(spark, root))


def fact_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows that are missing, stale or changed against a fresh computation."""
    return quality.fact_drift(read_table(spark, root, "fct_prior"), ods_bond(spark, root))


def fact_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fact ids without a dimension row."""
    return quality.fact_orphans(
        read_table(spark, root, "fct_prior"), read_table(spark, root, "dim_prior")
    )


def fact_with_dim(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with their bond attributes, as a reporting dashboard shows them."""
    return quality.fact_with_dim(
        read_table(spark, root, "fct_prior"), read_table(spark, root, "dim_prior")
    )


def resolve_target_date(spark: SparkSession, root: str) -> DataFrame:
    """The processing day of every run request."""
    runs = read_table(spark, root, "run_requests")
    return runs.select(
        "run_id",
        resolve_processing_date(runs["flow"], runs["run_ts"], runs["target_date"]).alias(
            "processing_date"
        ),
    )


def top_turnover_bonds(spark: SparkSession, root: str) -> DataFrame:
    """The ten bonds with the highest turnover on each trading day."""
    return reports.top_turnover(ods_bond(spark, root), 10)


def yield_curve(spark: SparkSession, root: str) -> DataFrame:
    """Turnover-weighted yield at close per trading day and whole years to maturity."""
    return reports.yield_curve(ods_bond(spark, root))


def fact_with_valid_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the bond attributes that held on its trading day."""
    return marts.fact_with_valid_dim(read_table(spark, root, "fct_prior"), read_table(spark, root, "dim_dated"))


def dim_history(spark: SparkSession, root: str) -> DataFrame:
    """The bond dimension with validity dates, from the whole operational table."""
    return marts.dim_history(ods_bond(spark, root))


def whole_history(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and landed history together, in the operational layout."""
    return ods_bond(spark, root).unionByName(conform.ods_conform(read_table(spark, root, "raw_history")))


def monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices and turnover per bond and month over loaded and landed history together."""
    return reports.monthly_prices(whole_history(spark, root))


_BOND_HISTORY_SQL = f"(SELECT * FROM ods_bond UNION ALL BY NAME {CONFORMED_ROWS_SQL}) AS history WHERE secid <> ''"

HISTORY_GAPS_SQL = f"""
WITH held AS (SELECT DISTINCT secid, tradedate FROM {_BOND_HISTORY_SQL} AND boardid = 'TQOB'),
spans AS (SELECT secid, min(tradedate) AS a, max(tradedate) AS b FROM held GROUP BY secid),
days AS (SELECT tradedate, row_number() OVER (ORDER BY tradedate) AS n FROM (SELECT DISTINCT tradedate FROM held)),
missing AS (
  SELECT s.secid, d.tradedate, d.n - row_number() OVER (PARTITION BY s.secid ORDER BY d.n) AS spell
  FROM spans AS s JOIN days AS d ON d.tradedate BETWEEN s.a AND s.b
  ANTI JOIN held AS h ON h.secid = s.secid AND h.tradedate = d.tradedate)
SELECT secid, min(tradedate) AS gap_from, max(tradedate) AS gap_till, count(*) AS days FROM missing GROUP BY secid, spell
"""

VALUATION_PRICES_SQL = f"""
WITH history AS (SELECT * FROM {_BOND_HISTORY_SQL}),
days AS (SELECT tradedate, row_number() OVER (ORDER BY tradedate) AS n FROM (SELECT DISTINCT tradedate FROM history)),
priced AS (
  SELECT secid, tradedate, n, CAST(sum(waprice * volume) AS DOUBLE) / sum(volume) AS price
  FROM history JOIN days USING (tradedate) WHERE volume > 0 GROUP BY ALL),
spans AS (SELECT secid, max(tradedate) AS last FROM history GROUP BY secid)
SELECT d.tradedate, s.secid, p.price, p.tradedate AS price_date, d.n - p.n AS age
FROM spans AS s JOIN days AS d ON d.tradedate <= s.last
ASOF JOIN priced AS p ON p.secid = s.secid AND p.tradedate <= d.tradedate
"""


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Market days missing from a bond's history, so that they can be fetched again."""
    return reports.history_gaps(whole_history(spark, root))


def valuation_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every bond's price on every market day, carried over days without trades."""
    return reports.valuation_prices(whole_history(spark, root))


def yield_curve_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Every traded bond's distance from its day's yield curve, over loaded and landed history."""
    return reports.yield_curve_spreads(whole_history(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: rows lost, changed or loaded too often between raw layer and operational table."""
    raw = read_table(spark, root, "raw_loaded").unionByName(read_table(spark, root, "raw_history"))
    return quality.load_reconciliation(raw, ods_bond(spark, root))
