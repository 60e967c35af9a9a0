"""Dropping lines that a web site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondmart.llm.storage import settle, store

#: A line goes if more than this share of its site's pages have it, on this many pages at least.
BOILERPLATE_SHARE = 0.2
LEAST_PAGES = 2

UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|"
    r"li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """The lines of text that ``html`` shows: one for each block element, trimmed, none empty."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, ""), BREAKS, "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(F.split(text, "\n"), F.trim)
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without it."""
    return F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def drop_boilerplate(
    pages: DataFrame, share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """The text of every row of ``pages`` (page_id, url, html) without its site's boilerplate.

    Returns (page_id, host, n_lines, n_dropped, text). A line is boilerplate if ``share`` of
    the host's pages or fewer would not cover those that contain it; a page counts once.
    Pages without a host are one site. Null html has no lines. Repeated rows count as pages
    of their own, null ids stay null, other columns are ignored, and an empty table gives no
    rows. Lines are counted by a 64-bit hash of host and line, within tasks first.
    """
    texts = pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    keyed = store(texts.withColumn("keys", F.transform("lines", lambda line: F.xxhash64("host", line))))
    lines = keyed.select("page_id", "host", F.array_distinct("keys").alias("keys"))
    totals = lines.groupBy("host").agg(F.count("*").alias("pages"))
    counts = lines.select("host", F.explode("keys").alias("key")).groupBy("host", "key").count()
    repeated = settle(
        counts.where(F.col("count") >= least_pages).join(totals, "host").where(F.col("count") > share * F.col("pages")).select("key")
    )
    dropped = (
        lines.select("page_id", F.explode("keys").alias("key"))
        .join(repeated, "key").groupBy("page_id").agg(F.collect_set("key").alias("dropped"))
        .withColumnRenamed("page_id", "of")
    )
    found = F.arrays_zip("lines", "keys")
    gone = F.coalesce("dropped", F.array().cast("array<bigint>"))
    kept = F.filter(found, lambda line: ~F.array_contains(F.col("gone"), line["keys"]))
    return (
        keyed.join(dropped, F.col("page_id").eqNullSafe(F.col("of")), "left")
        .withColumn("gone", gone)
        .withColumn("kept", kept)
        .select(
            "page_id", "host", F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept.lines", "\n").alias("text"),
        )
    )
