"""Cut a corpus into shards of near equal bytes with a k-d tree over its metadata.

Each node of the tree is split at the weighted median of its widest metadata
dimension. All nodes of a level are split together: two histograms per level find the
medians, so no node is ever sorted or gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.components import BROADCAST_ROWS
from roadlens.llm.tables import corpus_table
from roadlens.session import materialize

#: Scaled to 0..1 over the table; a node is split along the one it spans most.
DIMENSIONS = ("by_size", "by_source", "by_lang", "by_id")
BUCKETS = 1024
TIE_BUCKETS = 1 << 16
SLOT_GROUPS = 64


def document_metadata(docs: DataFrame) -> DataFrame:
    """doc_id, size in bytes plus one, text_crc32, and the raw dimensions."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    number = lambda name: F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary"))
    return docs.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log(size).alias("by_size"), number("source").cast("double").alias("by_source"),
        number("lang").cast("double").alias("by_lang"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.0)).alias("by_id"))


def _split_level(rows: DataFrame, send: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Split each node (first, leaves) with more than one leaf in two.

    ``send`` marks tables with a row per node for the join with the rows.
    """
    node = ["first", "leaves"]
    open_rows = rows.where("leaves > 1")
    spans = open_rows.groupBy(node).agg(
        F.sum("size").alias("bytes"),
        F.array(*[F.struct((F.max(d) - F.min(d)).alias("span"), F.lit(-i).alias("order"),
                           F.min(d).alias("low")) for i, d in enumerate(DIMENSIONS)]).alias("all"))
    spans = spans.select(*node, "bytes", F.array_max("all").alias("widest"))
    place = F.when(F.col("widest.span") > 0, F.floor(
        (F.element_at(F.array(*DIMENSIONS), (1 - F.col("widest.order")).cast("int"))
         - F.col("widest.low")) / F.col("widest.span") * (BUCKETS - 1))).otherwise(0)
    placed = open_rows.join(send(spans), node).withColumn("bucket", place.cast("long"))

    # the bucket that holds the weighted median, and what lies before it
    wanted = F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")
    ordered = Window.partitionBy(node).orderBy("bucket")
    cut = (placed.groupBy(*node, "bytes", "bucket").agg(F.sum("size").alias("own"))
           .withColumn("upto", F.sum("own").over(ordered))
           .where((F.col("upto") >= wanted) & (F.col("upto") - F.col("own") < wanted))
           .select(*node, F.col("bucket").alias("cut"),
                   (wanted - F.col("upto") + F.col("own")).alias("missing")))
    placed = placed.join(send(cut), node)

    # inside that bucket, rows go by a hash; the part nearest to the median goes left
    ordered = Window.partitionBy(node).orderBy("tie")
    fine = (placed.where("bucket = cut").groupBy(*node, "missing", "tie").agg(F.sum("size").alias("own"))
            .withColumn("upto", F.sum("own").over(ordered))
            .where(F.col("upto") - F.col("own") / 2 <= F.col("missing"))
            .groupBy(node).agg(F.max("tie").alias("last_tie")))
    placed = placed.join(send(fine), node, "left")
    left = (F.col("bucket") < F.col("cut")) | (
        (F.col("bucket") == F.col("cut")) & (F.col("tie") <= F.coalesce("last_tie", F.lit(-1))))
    half = F.floor(F.col("leaves") / 2)
    split = placed.withColumns({"first": F.when(left, F.col("first")).otherwise(F.col("first") + half),
                                "leaves": F.when(left, half).otherwise(F.col("leaves") - half)})
    return split.select(rows.columns).union(rows.where("leaves <= 1"))


def kd_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    Give ``target_bytes`` (leaves are split until they hold about that much) or the
    number of ``shards``. Shards differ by little more than single documents. A null
    text weighs 1 byte; null or repeated ids, sources and languages are values like
    any other. An empty table gives an empty result. ``slot`` counts a shard's rows
    from 0 without gaps.
    """
    rows = document_metadata(docs)
    limits = rows.agg(F.sum("size").alias("bytes"), *[F.min(d).alias(f"{d}_low") for d in DIMENSIONS],
                      *[F.max(d).alias(f"{d}_high") for d in DIMENSIONS]).first()
    total = limits["bytes"] or 0
    leaves = shards or max(1, math.ceil(total / target_bytes))
    scaled = {d: (F.col(d) - (limits[f"{d}_low"] or 0.0))
              / ((limits[f"{d}_high"] or 0.0) - (limits[f"{d}_low"] or 0.0) or 1.0) for d in DIMENSIONS}
    rows = materialize(rows.withColumns(scaled).withColumns({
        "tie": F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(TIE_BUCKETS)),
        "first": F.lit(0).cast("long"), "leaves": F.lit(leaves).cast("long")}))
    # a level has fewer nodes than the tree has leaves; few are sent to every executor
    send = F.broadcast if leaves * SLOT_GROUPS <= BROADCAST_ROWS else lambda table: table
    for _ in range(math.ceil(math.log2(leaves)) if leaves > 1 else 0):
        rows = materialize(_split_level(rows, send))

    # slots: number small groups of a shard apart, then shift each by the groups before it
    rows = rows.withColumn("part", F.pmod("tie", F.lit(SLOT_GROUPS)))
    before = Window.partitionBy("first").orderBy("part")
    starts = rows.groupBy("first", "part").agg(F.count("*").alias("n")).select(
        "first", "part", (F.sum("n").over(before) - F.col("n")).alias("start"))
    order = Window.partitionBy("first", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order) - 1).join(send(starts), ["first", "part"])
            .select("doc_id", "size", "text_crc32", F.col("first").cast("int").alias("shard"),
                    (F.col("start") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    shards = kd_shards(corpus_table(spark, base_dir, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
