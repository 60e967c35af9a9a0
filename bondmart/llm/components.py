"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondmart.llm.storage import settle


def _least(pairs: DataFrame) -> DataFrame:
    """Each node of ``pairs`` (node, other) with the smallest of itself and its others."""
    return pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))


def _star(pairs: DataFrame, others: str) -> DataFrame:
    """Links the neighbours that ``others`` selects to their node's smallest neighbour."""
    linked = pairs.join(_least(pairs).withColumnRenamed("node", "of"), F.col("node") == F.col("of"))
    moved = linked.where(others).select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = linked.select("node", F.col("least").alias("other"))
    return (moved.unionByName(own) if others == "other < node" else moved).where("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, other): the smallest node it can reach.

    Neighbours are linked to smaller and smaller nodes, first the larger ones and then the
    smaller ones, until nothing changes; this takes a number of rounds that grows with the
    logarithm of the longest path. An empty table gives no rows; loops and repeated edges
    change nothing.
    """
    ordered = edges.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links = settle(ordered.where("node > other").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = settle(_star(_star(both, "other > node"), "other < node"))
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.select("node", F.col("other").alias("root")).unionByName(roots)
