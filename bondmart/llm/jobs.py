"""The corpus jobs over a folder of tables: each reads whole tables and returns its result.

``root`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``pages`` (page_id, url, html) as Parquet. Vocabularies are read from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondmart.llm import (
    block_naming,
    credentials,
    jaccard,
    language_codes,
    lattice,
    mixing,
    ngram_model,
    packing,
    quality_rules,
    site_lines,
    token_alignment,
    url_rules,
)
from bondmart.llm.storage import text_hash
from bondmart.sources.tables import table_path

#: Of seven parts of the documents, dealt by a checksum of the id, the one that is not learned from.
HELD_OUT = 2
#: Of four parts, the one that languages are not learned from.
LANGUAGE_HELD_OUT = 2
SHINGLE_WORDS = 4
SHINGLE_PERCENT = 85


#: Rows that go to Python at once. Texts are long, so Spark's ten thousand would take much memory.
BATCH_ROWS = "1000"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root``; from then on the session passes rows to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(table_path(root, name))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "tier", "step_group",
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of each piece."""
    return packed_pieces(read(spark, root, "documents"))


def clean_page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every page's text without the lines that its site repeats."""
    return site_lines.drop_boilerplate(read(spark, root, "pages"))


def mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    mixed = mixing.mix_sources(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts for every document, and whether it keeps the quality rules."""
    judged = quality_rules.judge_quality(read(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from six in seven of them."""
    trained = F.crc32(F.col("doc_id").cast("string")) % 7 != HELD_OUT
    scored = lattice.score_texts(read(spark, root, "documents"), os.environ["TOKENIZER_DIR"], trained)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: counts by kind, a digest of the plain ones, all places."""
    found = credentials.find_secrets(read(spark, root, "documents"))
    plain = F.filter("spans", lambda s: ~s.hidden & s.kind.isin("assign", "access", "hex"))

    def written(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("plain", plain).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written("plain"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_ids(labels: DataFrame) -> DataFrame:
    return labels.where("toxic = 1").select("doc_id")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = ngram_model.fit_quality(docs, trusted_ids(labels), toxic_ids(labels))
    return ngram_model.judge_documents(docs, model)


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal one that stays, with a checksum of its text."""
    docs = read(spark, root, "documents")
    digests = docs.select(
        F.col("doc_id").alias("of"), text_hash().alias("hash"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))
    return block_naming.find_copies(docs).join(digests, same).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the group of near-duplicates it belongs to."""
    found = jaccard.near_duplicates(read(spark, root, "documents"), SHINGLE_WORDS, SHINGLE_PERCENT)
    return found.withColumnRenamed("n_grams", "n_shingles")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL, and the rule that gave it."""
    return url_rules.judge_urls(read(spark, root, "pages"))


def tell_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by its text, learned from three in four of those with a known one."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == LANGUAGE_HELD_OUT, F.lit(False))
    told = language_codes.tell_languages(docs, language_codes.fit_languages(docs, ~held_out))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_tokens(read(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
