"""The network that roadside readers span: links, fastest routes, and trips put on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.passages import KEPT_CODE
from roadlens.session import materialize

#: Routes grow by up to two to this power links a round.
DOUBLINGS = 2


def reader_links(passages: DataFrame, code: int = KEPT_CODE) -> DataFrame:
    """Median travel time (seconds) and number of passages of each directed pair of readers.

    ``passages`` are typed and may hold copies of a workbook row. Only passages between two
    different readers with a travel time above 0 count.
    """
    t = F.col("trvl_tm")
    rows = passages.where((F.col("error_cd") == code) & (F.col("before_rse_id") != F.col("rse_id")) & (t > 0) & ~F.isnan(t))
    return (rows.select("src_file", "src_row", "before_rse_id", "rse_id", "trvl_tm").distinct()
            .groupBy("before_rse_id", "rse_id").agg(F.median("trvl_tm").alias("seconds"), F.count("*").alias("passages")))


def _longer(routes: DataFrame, more: DataFrame) -> DataFrame:
    """``routes`` continued by ``more``, without round trips."""
    more = more.select(F.col("start").alias("end"), F.col("end").alias("_end"), F.col("cost").alias("_cost"),
                       F.slice("route", F.lit(2), F.size("route")).alias("_route"))
    return routes.join(more, "end").where("start != _end").select(
        "start", F.col("_end").alias("end"), (F.col("cost") + F.col("_cost")).alias("cost"),
        F.concat("route", "_route").alias("route"))


def fastest_routes(links: DataFrame) -> DataFrame:
    """The least-cost route between any two places that ``links`` (start, end, cost above 0) join.

    Returns start, end, cost and route, the places from start to end. Of equally cheap routes the
    one that comes first wins, compared place by place. Each round continues the routes that the
    last one improved, until none improves; so any number of links is fine.
    """
    def best(routes: DataFrame) -> DataFrame:
        # a route known before sorts ahead of an equal new one, so only real improvements stay new
        least = F.min(F.struct("cost", "route", "new"))
        return materialize(routes.groupBy("start", "end").agg(least.alias("r")).select("start", "end", "r.*"))

    known = best(links.where("start != end").select("start", "end", "cost", F.array("start", "end").alias("route"), F.lit(True).alias("new")))
    for _ in range(DOUBLINGS):
        known = best(known.union(_longer(known, known).withColumn("new", F.lit(True))))
    steps, known = known, known.withColumn("new", F.lit(True))
    while not known.where("new").isEmpty():
        longer = _longer(known.where("new"), steps).withColumn("new", F.lit(True))
        known = best(known.withColumn("new", F.lit(False)).union(longer))
    return known.drop("new")


def assigned_demand(links: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips per link when each takes the fastest route, next to the passages seen there.

    ``links`` as from :func:`reader_links`; times are taken in whole milliseconds. Trips that end
    where they began, or between places that no route joins, load no link.
    """
    timed = materialize(links.select(
        "before_rse_id", "rse_id", F.greatest(F.floor(F.col("seconds") * 1000 + 0.5), F.lit(1)).cast("long").alias("ms"),
        F.col("passages").alias("observed")))
    routes = fastest_routes(timed.select(F.col("before_rse_id").alias("start"), F.col("rse_id").alias("end"), F.col("ms").alias("cost")))
    demand = trips.groupBy(F.col("origin").alias("start"), F.col("destination").alias("end")).agg(F.count("*").alias("trips"))
    hops = F.arrays_zip(F.slice("route", F.lit(1), F.size("route") - 1).alias("before_rse_id"),
                        F.slice("route", F.lit(2), F.size("route") - 1).alias("rse_id"))
    loads = (routes.join(demand, ["start", "end"]).select("trips", F.inline(hops))
             .toDF("trips", "before_rse_id", "rse_id").groupBy("before_rse_id", "rse_id").agg(F.sum("trips").alias("assigned")))
    return timed.join(loads, ["before_rse_id", "rse_id"], "left").select(
        "before_rse_id", "rse_id", "ms", F.coalesce("assigned", F.lit(0).cast("long")).alias("assigned"), "observed")
