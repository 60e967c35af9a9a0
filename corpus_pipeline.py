"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those that stay, with
all their columns; the last returns the packed pieces. Between stages the documents are
written as Parquet in the cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.llm import block_naming, jaccard, jobs, mixing, ngram_model
from bondmart.llm.storage import text_hash
from bondmart.session import fresh_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """(row, doc_id): each row of ``docs`` as one value, so that its columns may have any name."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), "doc_id")


def _chosen(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents that ``found`` (doc_id, text_hash, kept) keeps, each once if rows repeat."""

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"no_id": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})

    key = ["no_id", "doc_id", "text_hash"]
    kept = keyed(found.where("kept").select("doc_id", "text_hash")).select(*key)
    rows = keyed(_whole_rows(docs)).withColumn("text_hash", text_hash("row.text"))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")


def _copies(docs: DataFrame, times: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``times`` (doc_id, copies) says; the most counts if an id repeats."""
    wanted = times.groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    repeated = _whole_rows(docs).join(wanted.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("of")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without insults whose perplexity is usual for trusted text of their language."""
    labels = jobs.read(spark, sf_dir, "labels")
    model = ngram_model.fit_quality(docs, jobs.trusted_ids(labels), jobs.toxic_ids(labels))
    return ngram_model.keep_fluent(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _chosen(docs, block_naming.find_copies(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _chosen(docs, jaccard.near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks for."""
    return _copies(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
