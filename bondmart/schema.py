"""Declared layouts of every table the pipeline reads or writes.

The history API returns 29 fields per row. They are declared once here and
every other layout (raw layer, operational table, marts) is derived from
that list, so a field can never be spelled or typed differently in two places.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 6)
AMOUNT_SUM = T.DecimalType(30, 6)

# The 29 history fields in API order: (name, raw type, kind).
# kind is "text", "date" (text in the raw layer, a date once conformed),
# "count" (bigint) or "price" (decimal(20,6)).
HISTORY_FIELDS: list[tuple[str, str]] = [
    ("BOARDID", "text"),
    ("TRADEDATE", "date"),
    ("SHORTNAME", "text"),
    ("SECID", "text"),
    ("NUMTRADES", "count"),
    ("VALUE", "price"),
    ("LOW", "price"),
    ("HIGH", "price"),
    ("CLOSE", "price"),
    ("LEGALCLOSEPRICE", "price"),
    ("ACCINT", "price"),
    ("WAPRICE", "price"),
    ("YIELDCLOSE", "price"),
    ("OPEN", "price"),
    ("VOLUME", "count"),
    ("MARKETPRICE2", "price"),
    ("MARKETPRICE3", "price"),
    ("MP2VALTRD", "price"),
    ("MARKETPRICE3TRADESVALUE", "price"),
    ("MATDATE", "date"),
    ("DURATION", "price"),
    ("YIELDATWAP", "price"),
    ("COUPONPERCENT", "price"),
    ("COUPONVALUE", "price"),
    ("LASTTRADEDATE", "date"),
    ("FACEVALUE", "price"),
    ("CURRENCYID", "text"),
    ("FACEUNIT", "text"),
    ("TRADINGSESSION", "text"),
]

FIELD_NAMES: list[str] = [name for name, _ in HISTORY_FIELDS]
TEXT_FIELDS: list[str] = [n for n, k in HISTORY_FIELDS if k == "text"]
DATE_FIELDS: list[str] = [n for n, k in HISTORY_FIELDS if k == "date"]
COUNT_FIELDS: list[str] = [n for n, k in HISTORY_FIELDS if k == "count"]
NUMBER_FIELDS: list[str] = [n for n, k in HISTORY_FIELDS if k in ("count", "price")]

_RAW_TYPES = {
    "text": T.StringType(),
    "date": T.StringType(),
    "count": T.LongType(),
    "price": PRICE,
}
_ODS_TYPES = {
    "text": T.StringType(),
    "date": T.DateType(),
    "count": T.LongType(),
    "price": PRICE,
}


def raw_type(name: str) -> T.DataType:
    return _RAW_TYPES[dict(HISTORY_FIELDS)[name]]


EXTRA = T.MapType(T.StringType(), T.StringType(), True)

# Rows of the history API as decoded, before landing.
HISTORY_SCHEMA = T.StructType(
    [T.StructField(n, _RAW_TYPES[k], True) for n, k in HISTORY_FIELDS]
)

# Landed raw layer: the 29 fields, unknown fields as text, and the landing day.
RAW_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields
    + [
        T.StructField("extra", EXTRA, True),
        T.StructField("load_date", T.DateType(), True),
    ]
)
RAW_COLUMNS: list[str] = RAW_SCHEMA.fieldNames()

# Operational table: the 29 fields lower-cased and typed, plus the load date.
ODS_SCHEMA = T.StructType(
    [T.StructField(n.lower(), _ODS_TYPES[k], True) for n, k in HISTORY_FIELDS]
    + [T.StructField("trade_session_date", T.DateType(), True)]
)
ODS_COLUMNS: list[str] = ODS_SCHEMA.fieldNames()

DIM_SCHEMA = T.StructType(
    [
        T.StructField("secid", T.StringType(), True),
        T.StructField("shortname", T.StringType(), True),
        T.StructField("matdate", T.DateType(), True),
        T.StructField("facevalue", PRICE, True),
        T.StructField("currencyid", T.StringType(), True),
        T.StructField("faceunit", T.StringType(), True),
    ]
)
DIM_COLUMNS: list[str] = DIM_SCHEMA.fieldNames()

DATED_DIM_SCHEMA = T.StructType(
    DIM_SCHEMA.fields
    + [T.StructField("valid_from", T.DateType(), True), T.StructField("valid_to", T.DateType(), True)]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("tradedate", T.DateType(), True),
        T.StructField("secid", T.StringType(), True),
        T.StructField("numtrades", T.LongType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("value", AMOUNT_SUM, True),
        T.StructField("low", PRICE, True),
        T.StructField("high", PRICE, True),
        T.StructField("close_avg", T.DoubleType(), True),
        T.StructField("yieldclose_avg", T.DoubleType(), True),
    ]
)
FACT_COLUMNS: list[str] = FACT_SCHEMA.fieldNames()

LIST_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType(), True),
        T.StructField("load_date", T.DateType(), True),
        T.StructField("start", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

HIST_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("resp_id", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("secid", T.StringType(), True),
        T.StructField("boardid", T.StringType(), True),
        T.StructField("load_date", T.DateType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("list_id", T.LongType(), True),
    ]
)

RUN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("run_kind", T.StringType(), True),
        T.StructField("run_ts", T.TimestampType(), True),
        T.StructField("target_date", T.StringType(), True),
    ]
)

# Table name -> declared schema, for every table a warehouse folder holds.
TABLES: dict[str, T.StructType] = {
    "list_responses": LIST_RESPONSES_SCHEMA,
    "hist_responses": HIST_RESPONSES_SCHEMA,
    "raw_history": RAW_SCHEMA,
    "raw_loaded": RAW_SCHEMA,
    "ods_bond": ODS_SCHEMA,
    "dim_prior": DIM_SCHEMA,
    "dim_dated": DATED_DIM_SCHEMA,
    "fct_prior": FACT_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
}
