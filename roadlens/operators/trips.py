"""Vehicle trips out of roadside-reader sightings, and the flows they add up to.

Sightings are cut into legs per vehicle and day, so a vehicle that is seen very often is
spread over its days. Legs that go on over midnight are tied together afterwards. The number
of tasks follows that of the passages, so a larger table needs more tasks, not more memory in each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.passages import KEPT_CODE
from roadlens.session import materialize, shuffle_partitions

#: A longer pause between two sightings, in seconds, ends a trip.
TRIP_GAP = 1800
#: Published flows have at least so many vehicles.
LEAST_VEHICLES = 10
#: Passages whose trips are worked out in one task.
TASK_PASSAGES = 250_000
_EPOCH = dt.datetime(1970, 1, 1)


def vehicle_sightings(passages: DataFrame, code: int = KEPT_CODE) -> DataFrame:
    """(obe_id, reader, seen) from typed passages: both ends of each passage, so most sightings come twice.

    An end without a reader or a valid time is left out.
    """
    ends = F.array(F.struct(F.col("rse_id").alias("reader"), F.col("detected").alias("seen")),
                   F.struct(F.col("before_rse_id").alias("reader"), F.col("before_detected").alias("seen")))
    return (passages.where((F.col("error_cd") == code) & F.col("obe_id").isNotNull())
            .select("obe_id", F.inline(ends)).where("reader is not null and seen is not null"))


def _seconds_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def vehicle_trips(sightings: DataFrame, gap_s: int = TRIP_GAP, tasks: int | None = None) -> DataFrame:
    """One row per trip: obe_id, started, ended, origin, destination, sightings, readers.

    A sighting more than ``gap_s`` seconds after the vehicle's last one begins a new trip; midnight
    doesn't. Where several readers share a trip's first or last time, the least id counts. Equal sightings
    count once, so copies of a passage add nothing. The work is dealt out to ``tasks`` tasks, by default
    the session's number of shuffle partitions.
    """
    tasks = tasks or shuffle_partitions(sightings.sparkSession)
    # dealt out before repeats are dropped, which would hold all that one task reads in memory
    once = sightings.withColumn("day", F.to_date("seen")).repartition(tasks, "obe_id", "day").distinct()
    in_day = Window.partitionBy("obe_id", "day").orderBy("seen")
    before = F.lag("seen").over(in_day)
    begins = F.when(before.isNull() | (_seconds_between(before, "seen") > gap_s), F.col("seen"))
    rows = once.withColumn("begins", begins).withColumn("leg", F.last("begins", ignorenulls=True).over(in_day))
    # the last time has the least distance to itself, and of several readers there the least id wins
    back = _seconds_between("seen", F.lit(_EPOCH).cast("timestamp_ntz"))
    legs = rows.groupBy("obe_id", "day", "leg").agg(
        F.max("seen").alias("ended"), F.min(F.struct("seen", "reader"))["reader"].alias("origin"),
        F.min(F.struct(back.alias("back"), "reader"))["reader"].alias("destination"),
        F.count("*").alias("sightings"), F.collect_set("reader").alias("readers")).repartition(tasks, "obe_id")

    # a leg goes on with the vehicle's leg before it if the pause is short, over any number of midnights
    in_order = Window.partitionBy("obe_id").orderBy("leg")
    last = F.lag("ended").over(in_order)
    starts = F.when(last.isNull() | (_seconds_between(last, "leg") > gap_s), F.col("leg"))
    tied = legs.withColumn("starts", starts).withColumn("started", F.last("starts", ignorenulls=True).over(in_order))
    return tied.groupBy("obe_id", "started").agg(
        F.max("ended").alias("ended"), F.min_by("origin", "leg").alias("origin"),
        F.max_by("destination", "leg").alias("destination"), F.sum("sightings").alias("sightings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("readers")))).cast("long").alias("readers"))


def _vehicles() -> list[Column]:
    return [F.count("*").alias("trips"), F.count_distinct("obe_id").alias("vehicles")]


def trip_flows(trips: DataFrame) -> DataFrame:
    """Trips, vehicles and mean seconds per date and hour of the start, origin and destination."""
    return trips.groupBy(F.to_date("started").alias("date"), F.hour("started").alias("hour"), "origin", "destination").agg(
        *_vehicles(), F.avg(_seconds_between("started", "ended")).alias("mean_s"))


def released_flows(trips: DataFrame, readers: DataFrame, least: int = LEAST_VEHICLES) -> DataFrame:
    """Flows of at least ``least`` distinct vehicles; rarer ones are merged into coarser ones.

    Level 1 groups trips by date, hour, origin and destination, level 2 leaves out the hour, level 3
    has the roads of both readers (rse_id and road_nm in ``readers``) and level 4 the date alone. A
    trip counts at the first level at which its group is large enough, or not at all.
    """
    roads = readers.select("rse_id", "road_nm")
    road = lambda end: roads.select(F.col("rse_id").alias(end), F.col("road_nm").alias(f"{end}_road"))
    none = F.lit(None).cast("string")
    left = trips.select("obe_id", F.to_date("started").alias("date"), F.hour("started").alias("hour"), "origin", "destination")
    left = materialize(left.join(road("origin"), "origin", "left").join(road("destination"), "destination", "left"))
    levels = [("hour", "origin", "destination"), (None, "origin", "destination"),
              (None, "origin_road", "destination_road"), (None, None, None)]
    released = None
    for level, (hour, origin, destination) in enumerate(levels, 1):
        keyed = left.withColumns({
            "_hour": F.col(hour) if hour else F.lit(None).cast("int"),
            "_from": F.col(origin) if origin else none, "_to": F.col(destination) if destination else none})
        key = ["date", "_hour", "_from", "_to"]
        groups = materialize(keyed.groupBy(*key).agg(*_vehicles()))
        found = groups.where(F.col("vehicles") >= least).select(
            F.lit(level).alias("level"), "date", F.col("_hour").alias("hour"), F.col("_from").alias("origin"),
            F.col("_to").alias("destination"), "trips", "vehicles")
        released = found if released is None else released.union(found)
        rare = groups.where(F.col("vehicles") < least).select(*[F.col(k).alias(f"{k}_rare") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"{k}_rare")) for k in key]
        left = keyed.join(rare, same, "left_semi").drop("_hour", "_from", "_to")
    return released
