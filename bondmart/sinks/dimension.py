"""The bond dimension as a series of immutable snapshots.

An upsert reads the current dimension and writes the whole new dimension
next to it, so it never overwrites a table while reading it. Each snapshot
is a folder ``v=<number>``; Spark marks a folder ``_SUCCESS`` only when its
write has committed, and readers take the highest committed number. Writing
that marker is therefore the switch: a failed upsert leaves the previous
snapshot current, and a rerun simply commits another identical snapshot.
The dimension holds one row per bond version, so rewriting it whole is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondmart.schema import DIM_SCHEMA
from bondmart.sinks.storage import child_names, exists

PREFIX = "v="
COMMITTED = "_SUCCESS"


def committed_versions(spark: SparkSession, dim_root: str) -> list[int]:
    versions = []
    for name in child_names(spark, dim_root):
        if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            if exists(spark, f"{dim_root}/{name}/{COMMITTED}"):
                versions.append(int(name[len(PREFIX):]))
    return sorted(versions)


def current_path(spark: SparkSession, dim_root: str) -> str | None:
    versions = committed_versions(spark, dim_root)
    return f"{dim_root}/{PREFIX}{versions[-1]}" if versions else None


def read_current(spark: SparkSession, dim_root: str, schema: StructType = DIM_SCHEMA) -> DataFrame:
    """The current dimension (no rows if nothing has been committed yet)."""
    path = current_path(spark, dim_root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def commit(spark: SparkSession, rows: DataFrame, dim_root: str, schema: StructType = DIM_SCHEMA) -> str:
    """Write ``rows`` as the next snapshot; it becomes current once committed."""
    versions = committed_versions(spark, dim_root)
    taken = {
        int(n[len(PREFIX):])
        for n in child_names(spark, dim_root)
        if n.startswith(PREFIX) and n[len(PREFIX):].isdigit()
    }
    nxt = max(taken | set(versions) | {0}) + 1
    path = f"{dim_root}/{PREFIX}{nxt}"
    # Rebalance rather than coalesce(1): a single partition would also pull the
    # upstream distinct aggregate into one task; AQE merges the small output
    # into as few files as its size needs.
    rows.select(*schema.fieldNames()).hint("rebalance").write.mode("errorifexists").parquet(path)
    return path
