"""Exact deduplication by naming blocks of text.

Texts are cut into blocks of a fixed size. Equal blocks get one integer name, that of their
first place in the corpus. Then names of adjacent blocks are paired and the pairs named in
the same way, until each document has a single name. Two documents share it only if their
texts are equal: names stand for contents, not for hashes of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.llm.storage import settle, text_hash

BLOCK_BYTES = 4096


def text_blocks(texts: DataFrame, size: int) -> DataFrame:
    """(row, place, block) for ``texts`` (row, text); an empty text is one empty block.

    Blocks are bytes: unlike characters, these need no counting from the start of the text.
    """
    last = F.greatest(F.ceil(F.length("text") / size) - 1, F.lit(0)).cast("int")
    return texts.select("row", F.col("text").cast("binary").alias("text")).select("row", "text", F.explode(F.sequence(F.lit(0), last)).alias("place")).select(
        "row", "place", F.substring("text", F.col("place") * size + 1, F.lit(size)).alias("block")
    )


def name_blocks(blocks: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(row, place, name): equal blocks have equal names, others have not.

    Contents are compared once, where they have been gathered without their copies; after
    that a block is known by its digest. Blocks whose digest stands for several contents are
    joined by content instead.
    """
    keyed = blocks.withColumn("digest", digest(F.col("block")))
    contents = keyed.select("digest", "block").distinct().groupBy("digest").count()
    names = settle(contents.withColumn("name", F.monotonically_increasing_id()))
    places = keyed.select("row", "place", "digest").distinct()
    named = places.join(names.where("count = 1"), "digest").select("row", "place", "name")
    shared = names.where("count > 1").select("digest")
    if shared.isEmpty():
        return settle(named)
    unclear = keyed.join(shared, "digest", "left_semi").select("row", "place", "block").distinct()
    exact = settle(unclear.select("block").distinct().withColumn("name", -1 - F.monotonically_increasing_id()))
    return settle(named.unionByName(unclear.join(exact, "block").select("row", "place", "name")))


def name_pairs(named: DataFrame) -> DataFrame:
    """The same for pairs of neighbours; a last block without a partner is paired with nothing."""
    second = F.col("place") % 2 == 1
    pairs = named.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
        F.struct(F.max(F.when(~second, F.col("name"))), F.max(F.when(second, F.col("name")))).alias("pair")
    )
    names = settle(pairs.select("pair").distinct().withColumn("name", F.monotonically_increasing_id()))
    return settle(pairs.join(names, "pair").select("row", "place", "name"))


def name_texts(
    texts: DataFrame, size: int = BLOCK_BYTES, digest: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """(row, blocks, name) for ``texts`` (row, text): texts are equal if both numbers are."""
    named = name_blocks(text_blocks(texts, size), digest)
    blocks = named.groupBy("row").agg((F.max("place") + 1).alias("blocks"))
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    if most == 1:
        return named.select("row", F.lit(1).alias("blocks"), "name")
    long_texts = settle(blocks.where("blocks > 1"))
    pairs = named.join(long_texts, "row", "left_semi")
    for _ in range((most - 1).bit_length()):
        pairs = name_pairs(pairs)
    short = named.join(long_texts, "row", "left_anti").select("row", F.lit(1).alias("blocks"), "name")
    return short.unionByName(pairs.join(long_texts, "row").select("row", "blocks", "name"))


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document the copy that stays: (doc_id, keep_id, group_size, kept, text_hash).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    identical as they stand, null counting as empty. Of equal texts the one with the largest
    id stays, null being the smallest. Rows that repeat both id and text are one document
    with one row; those that repeat an id with another text are documents of their own, which
    ``text_hash`` tells apart. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id"), text_hash().alias("text_hash"))
    named = name_texts(docs.select(row.alias("row"), text.alias("text")))
    groups = named.groupBy("blocks", "name").agg(
        F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["blocks", "name"]).select(
        "row.doc_id", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "row.text_hash",
    )
