"""Near-duplicate documents: all pairs whose sets of word n-grams overlap enough.

Two sets with the wanted overlap share one of their rarest n-grams, so only those bring
documents together. The groups that arise are compared in blocks: the product of the block's
document by n-gram incidence with its transpose counts every overlap at once, and pairs
below the bound that their sizes set are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondmart.llm.components import connected_components
from bondmart.llm.selection import likely_rows
from bondmart.llm.storage import settle, text_hash

WORDS = 5
PERCENT = 80
#: N-grams are numbers below 2**63. The frequency of those up to this one is counted in all documents,
COUNTED = 2**61 - 1
#: and that of every one in the documents that the counted ones leave in large groups.
EVERY = 2**63 - 1
BLOCK_DOCS = 1024
SLAB_GRAMS = 2048
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def word_grams(text: str | None, words: int) -> np.ndarray:
    """The distinct n-grams of ``text`` as sorted numbers of 63 bits.

    A to Z are lower-cased; a word is a run without ASCII white space. A text with fewer
    words is a single n-gram, one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found)) >> 1], dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    n = len(found) - words + 1
    grams = hashes[:n].copy()
    for i in range(1, words):
        grams = (grams ^ (grams >> np.uint64(29))) * _MIX[i % 3] + hashes[i : i + n]
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX[0]
    return np.unique(grams >> np.uint64(1)).astype(np.int64)


def needed(size: int, percent: int) -> int:
    """The n-grams that a set of ``size`` shares at least with any set it links to."""
    return -(-size * percent // 100)


def gram_sets(docs: DataFrame, words: int, percent: int, last: int = COUNTED) -> DataFrame:
    """(doc_id, text_hash, n_grams, node, counted, sample) for each row: equal sets have one node, empty ones null.

    The sample holds the n-grams up to ``last``, of which there are ``counted``, and more in
    order of number where those are too few to meet every partner. A partition gives it once
    for each node.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, counted, samples = [], [], [], []
            for text in batch.column("text"):
                grams = word_grams(text.as_py(), words)
                node = xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1 if len(grams) else None
                enough = len(grams) - needed(len(grams), percent) + 1
                sizes.append(len(grams))
                counted.append(np.searchsorted(grams, last, side="right"))
                samples.append(None if node is None or node in seen else grams[: max(enough, counted[-1])])
                nodes.append(node)
                seen.add(node)
            numbers = [pa.array(column, pa.int64()) for column in (sizes, nodes, counted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *numbers, pa.array(samples, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_grams", "node", "counted", "sample"],
            )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_hash().alias("text_hash"), "text").mapInArrow(
        sets, "doc_id long, text_hash long, n_grams long, node long, counted long, sample array<long>"
    )


def candidate_edges(samples: DataFrame, sets: DataFrame, percent: int, last: int = COUNTED) -> DataFrame:
    """(node, other): a graph in which any two nodes that link are connected.

    ``samples`` has (node, sample), ``sets`` (node, n_grams, counted). Each set is ordered by how
    many others hold an n-gram, those after ``last`` coming at the end, by number. With the wanted
    overlap, two sets share one of the first ``size - needed + 1``. N-grams in one set only take
    places in that order but join nothing, so only the others travel on from where they are counted.
    """
    alike = Window.partitionBy("gram")
    shared = (
        samples.where("sample IS NOT NULL").select("node", F.explode("sample").alias("gram"))
        .select("node", "gram", *[of("node").over(alike).alias(name) for name, of in (("holders", F.count), ("low", F.min), ("high", F.max))])
        .where("low < high").select("node", "gram", "holders")
    )
    sizes = sets.where("node IS NOT NULL").groupBy("node").agg(F.first("n_grams").alias("n_grams"), F.first("counted").alias("counted"))
    held = shared.repartition("node").distinct().join(sizes, "node").withColumn("late", F.col("gram") > last)
    own = Window.partitionBy("node")
    place = F.col("counted") - F.count_if(~F.col("late")).over(own) + F.row_number().over(own.orderBy("late", "holders", "gram"))
    first = F.col("n_grams") - F.ceil(F.col("n_grams") * percent / 100) + 1
    rare = settle(held.withColumn("place", place).where(F.col("late") | (F.col("place") <= first)).select("node", "gram"))
    lowest = rare.groupBy("gram").agg(F.min("node").alias("other"))
    return rare.join(lowest, "gram").where("node > other").select("node", "other")


def divide_large(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``groups`` (node, root), with those of more than ``BLOCK_DOCS`` nodes formed anew from all their n-grams.

    Most counted n-grams are needed to meet every partner, so common ones are among them. These
    chain unlike documents into a group that outgrows the corpus, and the work of comparing a
    group grows with its square. Of all n-grams only the rarest few are needed.
    ``docs`` has (doc_id, text, text_hash).
    """
    large = groups.groupBy("root").count().where(F.col("count") > BLOCK_DOCS)
    chained = settle(groups.join(large, "root", "left_semi").select("node"))
    if chained.isEmpty():
        return groups
    wanted = sets.join(chained, "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("text_hash"))
    grams = gram_sets(likely_rows(docs, settle(wanted), "text_hash"), words, percent, EVERY)
    sizes = sets.withColumn("counted", F.col("n_grams"))
    divided = connected_components(candidate_edges(grams, sizes, percent, EVERY))
    # Some texts of other groups are among those found; they keep the group they have.
    return settle(groups.join(chained, "node", "left_anti").unionByName(divided.join(chained, "node", "left_semi")))


def overlap_counts(sets: list[np.ndarray], slab: int = SLAB_GRAMS) -> np.ndarray:
    """How many n-grams each two sets share, from products of incidence matrices."""
    sizes = [len(grams) for grams in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), slab):
        a, b = np.searchsorted(column, (start, start + slab))
        rows, place = np.unique(owner[a:b], return_inverse=True)
        incidence = np.zeros((len(rows), slab), dtype=np.float32)
        incidence[place, column[a:b] - start] = 1
        counts[np.ix_(rows, rows)] += incidence @ incidence.T
    np.fill_diagonal(counts, sizes)
    return counts


def linked_nodes(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each node the smallest one that links reach within the block."""
    sizes = np.array([len(grams) for grams in sets], dtype=np.float64)
    counts = overlap_counts(sets).astype(np.float64)
    links = 100 * counts >= percent * (sizes[:, None] + sizes - counts)
    roots = nodes.copy()
    while True:
        reached = np.where(links, roots, np.iinfo(np.int64).max).min(axis=1)
        if (reached == roots).all():
            return roots
        roots = reached


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Documents that links connect share a component: (doc_id, n_grams, component_id, text_hash, kept).

    Two documents link if their n-gram sets share ``percent`` of their union or more. The
    component is its smallest document id. ``docs`` needs ``doc_id`` and ``text``. A text
    without words links with nothing. Rows that repeat an id each get a row; null ids take
    part and come out null, with the component of what they link to. Equal sets are compared
    once, however many documents have them. ``kept`` marks the document that stands for its
    component, and every text without words; ``text_hash`` tells rows with one id apart. Groups beyond ``BLOCK_DOCS`` different sets are
    split, and every two blocks compared in a task of their own.
    """
    # The samples are worked out anew where they are needed: stored, they take half the room of the texts.
    samples = gram_sets(docs, words, percent)
    sets = settle(samples.drop("sample"))
    hashed = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    groups = divide_large(hashed, sets, connected_components(candidate_edges(samples, sets, percent)), words, percent)
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    members = settle(
        sets.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("example"))
        .join(groups, "node").join(sizes, "root")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [word_grams(text.as_py(), words) for text in batch.column("text")]
            arrays = [batch.column(name) for name in ("node", "root", "block", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(grams, pa.list_(pa.int64()))], ["node", "root", "block", "blocks", "grams"]
            )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "other": linked_nodes(nodes, list(rows["grams"]), percent)})

    example = members["example"]
    texts = likely_rows(hashed, members.select("example.text_hash"), "text_hash")
    holds_example = (texts["text_hash"] == example["text_hash"]) & texts["doc_id"].eqNullSafe(example["doc_id"])
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    edges = (
        texts.join(members, holds_example)
        .mapInArrow(grams_of, "node long, root long, block int, blocks int, grams array<long>")
        .withColumn("partner", partner)
        .groupBy("root", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"))
        .applyInPandas(compare, "node long, other long")
    )
    linked = connected_components(edges).withColumnRenamed("node", "of")
    found = sets.join(linked, F.col("node") == F.col("of"), "left").select(
        "doc_id", "n_grams", "text_hash", F.coalesce("root", "node").alias("class")
    )
    document = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    least = found.where("class IS NOT NULL").groupBy("class").agg(F.min(document).alias("least"))
    return found.join(least, "class", "left").select(
        "doc_id", "n_grams", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        "text_hash", (F.col("class").isNull() | (F.col("least") == document)).alias("kept"),
    )
