"""Reading warehouse tables under their declared schemas.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. A dataset can be a single file or a folder partitioned
by its date column; both read the same way. Reading with the declared schema
(never inferring it) keeps types stable from day to day and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.schema import RAW_SCHEMA, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the warehouse at ``root`` with its declared schema."""
    return read_parquet(spark, table_path(root, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet dataset at ``path`` with the declared schema of ``name``."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def raw_scan(spark: SparkSession, raw_path: str, day) -> DataFrame:
    """One landing day of the raw layer, under the declared raw schema.

    The filter is on the partition column, so on a layer partitioned by
    ``load_date`` only that day's folder is listed and read; on a single
    file it becomes a pushed-down row-group filter.
    """
    df = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
    return df.where(F.col("load_date") == F.lit(day).cast("date")).select(
        *RAW_SCHEMA.fieldNames()
    )
