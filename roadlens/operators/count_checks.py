"""Comparisons of traffic counts: between sources, between dates, and between intersections and groups.

A date or an intersection is compared with the mean of all others. That mean comes from
sums less the own value, so nothing is joined with itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.direction_profiles import CALENDAR_SLOTS, DAY_TYPES, HOURS
from roadlens.session import materialize

#: Distances closer than this are equal.
TIE = 1e-9
#: Intersections, and groups, that one task compares with each other.
BLOCK = 2048


def compare_sources(camera_slots: DataFrame, direction_hours: DataFrame) -> DataFrame:
    """Camera and direction counts per intersection, date and hour, and their ratio.

    A source without counts for an hour stays null. ``usual_ratio`` is the intersection's median ratio.
    """
    key = ["crsrd_id", "date", "hour"]
    cameras = camera_slots.groupBy(*key).agg(F.sum(F.col("go_trf") + F.col("left_trf")).alias("camera_volume"))
    both = cameras.join(direction_hours.select(*key, F.col("volume").alias("direction_volume")), key, "full")
    return both.withColumn("ratio", F.try_divide(F.col("camera_volume").cast("double"), F.col("direction_volume"))).withColumn(
        "usual_ratio", F.median("ratio").over(Window.partitionBy("crsrd_id")))


def like_day_type(hours: DataFrame) -> DataFrame:
    """The day type whose typical volumes come closest to those of each intersection and date.

    ``hours`` has crsrd_id, date, day_type, hour and volume. A typical volume is the mean of all
    other dates of the type at that hour; a gap is the mean distance to it over the ``hours`` for which
    all three types have one. Of equal gaps, the calendar's own day type wins, then the lower one.
    """
    same_hour = Window.partitionBy("crsrd_id", "hour")

    def distance(kind: int) -> Column:
        own = F.col("day_type") == kind
        total, dates = F.sum(F.when(own, F.col("volume"))).over(same_hour), F.count_if(own).over(same_hour)
        others = total - F.when(own, F.col("volume")).otherwise(0)
        return F.abs(F.col("volume") - F.try_divide(others.cast("double"), dates - own.cast("int")))

    kinds = range(DAY_TYPES)
    far = hours.select("crsrd_id", "date", "day_type", *[distance(k).alias(f"d{k}") for k in kinds])
    gaps = far.dropna(subset=[f"d{k}" for k in kinds]).groupBy("crsrd_id", "date", "day_type").agg(
        F.array(*[F.avg(f"d{k}") for k in kinds]).alias("gaps"), F.count("*").cast("int").alias("hours"))
    near = F.array_position(F.transform("gaps", lambda gap: gap - F.array_min("gaps") < TIE), True) - 1
    own_gap = F.get("gaps", F.col("day_type"))
    like = F.when(own_gap - F.array_min("gaps") < TIE, F.col("day_type")).otherwise(near.cast("int"))
    return gaps.withColumn("like_type", like).select(
        "crsrd_id", "date", "day_type", "like_type", own_gap.alias("own_gap"), F.get("gaps", "like_type").alias("like_gap"), "hours")


def calendar_profiles(hourly: DataFrame) -> DataFrame:
    """crsrd_id and its 72 shares of traffic, one per day type and hour, that sum up to 1.

    Volumes are means per direction over the dates with data, 0 where there are none. Intersections
    without any traffic are left out.
    """
    slot = F.col("day_type") * HOURS + F.col("hour")
    means = hourly.groupBy("crsrd_id", "dir", slot.alias("slot")).agg(F.avg("volume").alias("mean"))
    filled = F.map_from_entries(F.collect_list(F.struct("slot", "mean")))
    by_slot = means.groupBy("crsrd_id", "slot").agg(F.sum("mean").alias("mean")).groupBy("crsrd_id").agg(filled.alias("means"))
    volumes = F.transform(F.sequence(F.lit(0), F.lit(CALENDAR_SLOTS - 1)),
                          lambda i: F.coalesce(F.try_element_at("means", i), F.lit(0.0)))
    total = F.aggregate("volumes", F.lit(0.0), lambda acc, v: acc + v)
    return by_slot.select("crsrd_id", volumes.alias("volumes")).withColumn("total", total).where("total > 0").select(
        "crsrd_id", F.transform("volumes", lambda v: v / F.col("total")).alias("profile"))


def _nearest(intersections: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """crsrd_id, sa and distance of the nearest of ``groups`` and those equally near, for each intersection."""
    out = []
    sums, members = np.array(groups["sums"].tolist(), float).reshape(len(groups), CALENDAR_SLOTS), groups["members"].to_numpy()
    place = {sa: i for i, sa in enumerate(groups["sa"])}
    for crsrd_id, profile, own in zip(intersections["crsrd_id"], intersections["profile"], intersections["groups"]):
        total, count = sums, members
        mine = [place[sa] for sa in own if sa in place]
        if mine:
            total, count = sums.copy(), members.copy()
            total[mine] -= profile
            count[mine] -= 1
        some = np.flatnonzero(count)
        if len(some):
            distance = np.sqrt(((total[some] / count[some, None] - profile) ** 2).sum(axis=1))
            for i in np.flatnonzero(distance < distance.min() + TIE):
                out.append((crsrd_id, groups["sa"].iloc[some[i]], distance[i]))
    return pd.DataFrame(out, columns=["crsrd_id", "sa", "distance"])


def best_groups(profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """The group whose mean profile is nearest to each intersection's, itself left out of its groups.

    Returns crsrd_id, best_sa, distance and whether the intersection is a ``member`` already; all three
    are null if no group has another member with a profile. Of equally near groups the lower id wins.
    Intersections and groups are compared block by block.
    """
    pairs = membership.select("sa", "crsrd_id").distinct()
    profiles = materialize(profiles.join(pairs.groupBy("crsrd_id").agg(F.collect_list("sa").alias("groups")), "crsrd_id", "left")
                           .withColumn("groups", F.coalesce("groups", F.array().cast("array<bigint>"))))
    sums = materialize(profiles.select("profile", F.explode("groups").alias("sa")).groupBy("sa").agg(
        F.count("*").alias("members"), F.array(*[F.sum(F.get("profile", F.lit(i))) for i in range(CALENDAR_SLOTS)]).alias("sums")))

    near, far = (max(1, -(-table.count() // BLOCK)) for table in (profiles, sums))
    one_of = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count))
    each_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = profiles.withColumn("near", one_of("crsrd_id", near)).withColumn("far", each_of(far)).groupBy("near", "far")
    right = sums.withColumn("far", one_of("sa", far)).withColumn("near", each_of(near)).groupBy("near", "far")
    found = left.cogroup(right).applyInPandas(_nearest, "crsrd_id long, sa long, distance double")
    least = F.min("distance").over(Window.partitionBy("crsrd_id"))
    best = found.withColumn("least", least).where(F.col("distance") < F.col("least") + TIE).groupBy("crsrd_id").agg(
        F.min(F.struct("sa", "distance")).alias("best"))
    return profiles.join(best, "crsrd_id", "left").select(
        "crsrd_id", F.col("best.sa").alias("best_sa"), "best.distance", F.array_contains("groups", F.col("best.sa")).alias("member"))
