"""Connected components of a graph given as links, and joins with tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize

#: Tables of at most so many narrow rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Links that one task goes through.
TASK_LINKS = 500_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it is small; leave the join to Spark if not."""
    return F.broadcast(table) if table.count() <= rows else table


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes of ``links`` (a, b: long) that are not their component's least.

    ``component`` is the least node that links lead to, so a node that is missing here is its own
    component. Links to oneself, repeated links and either direction are fine. Each round ties
    every node to the least of its neighbours, first for the larger neighbours and then for the
    smaller ones, until nothing changes; the rounds grow with the logarithm of the diameter.
    The number of tasks follows that of the links, so few links need no shuffle at all.
    """
    larger_first = lambda df: (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                               .where("a > b").distinct())
    state = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    edges = materialize(larger_first(links))
    before, now = None, state(edges)
    while now != before and now[0]:
        tasks = -(-now[0] // TASK_LINKS)
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
        tied = large.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))).coalesce(tasks).where("a > b").distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("low"))
        small = tied.join(least, "a")
        edges = materialize(larger_first(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                small.select("a", F.col("low").alias("b"))).coalesce(tasks)))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
