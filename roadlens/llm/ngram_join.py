"""Join documents whose word 5-grams have a Jaccard similarity of 0.8 or more.

Candidates come from MinHash bands: documents that share a sequence of minimum hashes in one of
several trees meet. The sequence is as long as still finds pairs at the threshold with the target
probability. All pairs of the documents that meet are then compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components, small_side
from roadlens.llm.tables import corpus_table
from roadlens.session import materialize, shuffle_partitions

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
TREE_DEPTH = 8
TARGET_RECALL = 0.999
#: Documents, and bytes of text, of a block; two blocks are compared in one step.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 8 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float, trees: int = TREES, depth: int = TREE_DEPTH, recall: float = TARGET_RECALL) -> int:
    """Shorten the prefix from ``depth`` until a pair of ``similarity`` shares one in some tree with ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Shingler:
    """The distinct 5-word shingles of texts as 64-bit hashes, equal in every process."""

    def __init__(self):
        self.words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        if len(self.words) > 1_000_000:
            self.words.clear()
        known = self.words
        for word in words:
            if word not in known:
                known[word] = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        rolled = hashes[:len(words) - size + 1] if size else hashes
        for i in range(1, size):
            rolled = (rolled * _STEP) ^ (rolled >> np.uint64(31))
            rolled = rolled + hashes[i:len(words) - size + 1 + i]
        return np.unique(rolled * _STEP ^ (rolled >> np.uint64(29)))


def tree_keys(shingles: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """A key per tree: the hash of the document's prefix of ``length`` minimum hashes."""
    random = np.random.default_rng(5)
    factors = random.integers(1, 1 << 63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, trees * length, dtype=np.uint64)
    least = np.full(trees * length, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        mixed = part[None, :] * factors[:, None] + shifts[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    keys = np.arange(trees, dtype=np.uint64)
    for column in least.reshape(trees, length).T:
        keys = (keys ^ column) * _STEP
        keys ^= keys >> np.uint64(32)
    return keys.astype(np.int64)


def _index(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "keys": [tree_keys(shingler(t), length) for t in batch["text"]]})


def text_node(text: Column) -> Column:
    """Documents with equal texts are one node of the graph; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Symmetric matrix of the pairs of non-empty sets with Jaccard ``similarity`` or more.

    Counts common elements by matrix products, over slices of the elements that several sets have.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    columns, width = int(column[-1]) + 1 if len(column) else 0, 4096
    for first in range(0, columns, width):
        low, high = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sets), min(width, columns - first)), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (common > 0) & (common >= similarity * union - 1e-9)
    np.fill_diagonal(linked, False)
    return linked


def _compare_unit(members: list[tuple], similarity: float, shingler: Shingler) -> Iterator[tuple]:
    """(node, links, other) of the linked documents of a block, or of two blocks' pairs.

    ``other`` is a node of the same connected group, the same one for the whole group.
    """
    nodes, copies, blocks = (np.array(x) for x in zip(*((m[4], m[5], m[3]) for m in members)))
    linked = similar_sets([shingler(m[6]) for m in members], similarity)
    if members[0][1] != members[0][2]:
        linked &= blocks[:, None] != blocks[None, :]  # pairs within a block are compared in its own step
    links = linked @ copies
    group, before = np.arange(len(nodes)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group[None, :], len(nodes)).min(axis=1))
    for i in np.flatnonzero(links):
        yield int(nodes[i]), int(links[i]), int(nodes[group[i]])


def _compare(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Compare the documents of each pair of blocks; rows arrive sorted by it."""
    columns = ["cluster", "block_a", "block_b", "block", "node", "copies", "text"]
    rows = (row for batch in batches for row in batch[columns].itertuples(index=False, name=None))
    shingler, out = Shingler(), []
    for _, members in groupby(rows, key=lambda row: row[:3]):
        out += _compare_unit(list(members), similarity, shingler)
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=["node", "links", "other"])
            out = []
    if out:
        yield pd.DataFrame(out, columns=["node", "links", "other"])


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The nodes of ``docs`` (doc_id, text) and their links.

    The first table has node, copies (rows with that text) and first_id for every
    different text. The second has node, links (rows with a similar, different text) and
    component for the texts that have links.
    """
    texts = docs.select("doc_id", text_node(F.col("text")).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    length = prefix_length(similarity)
    keys = texts.select("node", "text").mapInPandas(lambda batches: _index(batches, length), "node long, keys array<long>")
    keys = materialize(keys.select("node", F.explode("keys").alias("key")))
    nodes = materialize(texts.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")))

    # documents that share a prefix are tied to the least of them; whole clusters are compared
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    met = keys.join(heads, "key").where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    ties = connected_components(met)
    clusters = materialize(ties.union(ties.select("component", "component")).distinct().join(nodes, "node")
                           .select("node", "component", "copies"))
    members = (texts.select("node", "text").join(small_side(clusters), "node").dropDuplicates(["node"]))
    members = materialize(members)
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    units = (members.join(small_side(materialize(sizes)), "component").withColumn("block", block)
             .withColumn("pair", F.explode(pairs))
             .select(F.col("component").alias("cluster"), F.col("pair.a").alias("block_a"), F.col("pair.b").alias("block_b"),
                     "block", "node", "copies", "text"))
    key = ["cluster", "block_a", "block_b"]
    found = materialize(units.repartition(shuffle_partitions(docs.sparkSession), *key).sortWithinPartitions(*key)
                        .mapInPandas(lambda batches: _compare(batches, similarity), "node long, links long, other long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left").select(
        "node", "links", F.coalesce("component", "node").alias("component"))
    return nodes, materialize(links)


def join_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return doc_id, group_id, copies and links for every row of ``docs`` (doc_id, text).

    ``group_id`` is the least doc_id of the connected group of similar documents (its own
    id for a document without any). ``copies`` counts the other rows with the same text,
    ``links`` the rows with a different text of Jaccard ``similarity`` or more. Texts are
    compared by lower-case words; fewer than five words are one shingle. Texts without
    words are similar only to equal ones; a null text counts as empty.
    """
    nodes, links = similar_texts(docs, similarity)
    groups = nodes.join(small_side(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = groups.join(least, "component").select(
        "node", "group_id", (F.col("copies") - 1).alias("copies"), F.coalesce("links", F.lit(0).cast("long")).alias("links"))
    return docs.select("doc_id", text_node(F.col("text")).alias("node")).join(groups, "node").drop("node")


def one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row per group of similar documents: the one with the least doc_id.

    All columns stay. Where several rows share that id, the one with the least text hash is
    kept, once. Groups whose ids are all null keep one row too.
    """
    nodes, links = similar_texts(docs, similarity)
    groups = nodes.join(small_side(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    place = F.struct(F.col("first_id").isNull(), "first_id", "node")
    keep = groups.groupBy("component").agg(F.min(place).alias("kept")).select("kept.node", "kept.first_id")
    # a text that only one row has needs no further look; of the others, rows with the least id are copies
    keep = materialize(keep.join(nodes.select("node", "copies"), "node").select(
        F.col("node").alias("_node"), F.col("first_id").alias("_first_id"), F.col("copies").alias("_copies")))
    rows = docs.withColumn("_node", text_node(F.col("text"))).join(keep, "_node").where(F.col("doc_id").eqNullSafe(F.col("_first_id")))
    single = rows.where("_copies = 1").select(docs.columns)
    return single.union(rows.where("_copies > 1").dropDuplicates(["_node"]).select(docs.columns))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group and the number of links of every document."""
    return join_similar(corpus_table(spark, base_dir, "documents"))
