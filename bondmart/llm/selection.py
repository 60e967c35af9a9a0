"""Selecting rows by a key where most of a table's rows are too long to travel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap for each wanted key; about one in so many other rows passes.
BITS_PER_KEY = 8


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``, which are all that are and few others.

    Every task holds a bitmap of the wanted keys' hashes, so no row is shuffled.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITS_PER_KEY * wanted.count() + 1)) + 1
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bitmap"))
    byte = F.substring("_bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), bucket == F.col("_bucket")).where(marked).drop("_bucket", "_bitmap")


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids`` (doc_id), found without shuffling them.

    Ids that pass the bitmap by chance are few; they are looked up by themselves and taken out.
    """
    known = docs.where("doc_id IS NOT NULL")
    chance = likely_rows(known.select("doc_id"), ids, "doc_id").join(ids, "doc_id", "left_anti").distinct()
    return likely_rows(known, ids, "doc_id").join(F.broadcast(chance), "doc_id", "left_anti")
