"""From 5-minute camera counts to per-slot clustering vectors of each intersection.

Shuffle plan: the raw log is reduced once by a partial + final aggregation on
(camera, slot). The compact slot rows are then hash-partitioned by ``crsrd_id``
once, and every later step (timeline, imputation window, slot totals, min-max
window, vector assembly, grouped model fits) keys on ``crsrd_id`` plus other
columns, so Spark reuses that one partitioning instead of shuffling again.
After the first aggregation an intersection holds at most 48 slots per day per
camera movement, however many raw rows (or how skewed) its cameras sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import slot_fields
from roadlens.functions.numeric import safe_share
from roadlens.session import shuffle_partitions
from roadlens.sources.schemas import VEHICLE_CLASSES

# Through traffic counts straight-on and right-turn columns; left turns alone.
THROUGH_COLUMNS = [f"go_{c}" for c in VEHICLE_CLASSES] + [f"right_{c}" for c in VEHICLE_CLASSES]
LEFT_COLUMNS = [f"left_{c}" for c in VEHICLE_CLASSES]
MOVEMENTS = ("GO", "LEFT")
SLOT_KEYS = ["crsrd_id", "date", "day_type", "hour", "minute"]


def _sum_present(columns: list[str]) -> Column:
    """Row sum where a missing cell counts 0 (a null must not void the row)."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in columns])


def camera_slot_volumes(log: DataFrame, master: DataFrame, minutes: int = 30) -> DataFrame:
    """Through and left volume per master camera and slot.

    Every log row counts (repeats and re-sends too). Cameras are matched to the
    master by exact id; others are dropped before anything is summed.
    """
    cameras = master.select("cctv_id", "crsrd_id")
    per_row = log.join(cameras, "cctv_id", "left_semi").select(
        "cctv_id", *slot_fields("reg_dt", minutes),
        _sum_present(THROUGH_COLUMNS).alias("go"), _sum_present(LEFT_COLUMNS).alias("left"))
    per_slot = (per_row.groupBy("cctv_id", "date", "day_type", "hour", "minute")
                .agg(F.sum("go").alias("go_trf"), F.sum("left").alias("left_trf")))
    return (per_slot.join(cameras, "cctv_id")
            .select("crsrd_id", "cctv_id", "date", "day_type", "hour", "minute",
                    "go_trf", "left_trf"))


def observed_slots(volumes: DataFrame) -> DataFrame:
    """Slots in which any camera of the intersection reported: the plan timeline."""
    return volumes.select(*SLOT_KEYS).distinct()


def intersection_cameras(master: DataFrame) -> DataFrame:
    """Each intersection's master cameras in ascending id order."""
    return (master.groupBy("crsrd_id")
            .agg(F.array_sort(F.collect_list("cctv_id")).alias("cameras")))


def aligned_movements(volumes: DataFrame, master: DataFrame) -> DataFrame:
    """A row per observed slot x master camera x movement; volume null when silent.

    Readings of one slot are gathered into a small map (at most the cameras of
    one intersection), so aligning needs no join against the large side.
    """
    parts = shuffle_partitions(volumes.sparkSession)
    slots = (volumes.repartition(parts, "crsrd_id")
             .groupBy(*SLOT_KEYS)
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "cctv_id", F.struct("go_trf", "left_trf")))).alias("readings")))
    with_cams = slots.join(intersection_cameras(master), "crsrd_id")
    per_cam = with_cams.select(
        *SLOT_KEYS, "readings", F.size("cameras").alias("n_cameras"),
        F.posexplode("cameras").alias("cam_pos", "cctv_id"))
    per_move = per_cam.select(
        "*", F.posexplode(F.array(*[F.lit(m) for m in MOVEMENTS])).alias("mv_pos", "movement"))
    reading = F.try_element_at(F.col("readings"), F.col("cctv_id"))
    volume = F.when(F.col("movement") == "GO", reading["go_trf"]).otherwise(reading["left_trf"])
    return per_move.select(
        "crsrd_id", "cctv_id", "movement", "date", "day_type", "hour", "minute",
        volume.alias("volume"),
        (F.col("cam_pos") * len(MOVEMENTS) + F.col("mv_pos")).alias("movement_index"),
        ((F.col("movement") == "LEFT") & (F.col("cam_pos") == F.col("n_cameras") - 1))
        .alias("last_left"))


def impute_rolling_mean(aligned: DataFrame, window: int = 24) -> DataFrame:
    """Fill a silent movement with the centred mean of observed values, else 0.

    The frame counts rows of the intersection timeline (``window // 2`` before,
    ``(window - 1) // 2`` after), so it crosses midnight, day types and outages.
    Observed values, including 0, are kept; fills never feed other fills.
    """
    w = (Window.partitionBy("crsrd_id", "cctv_id", "movement")
         .orderBy("date", "hour", "minute")
         .rowsBetween(-(window // 2), (window - 1) // 2))
    neighbours = F.avg(F.col("volume").cast("double")).over(w)
    return aligned.withColumn(
        "filled", F.coalesce(F.col("volume").cast("double"), neighbours, F.lit(0.0))
    ).withColumn("imputed", F.col("volume").isNull())


def slot_vectors(imputed: DataFrame, legacy_total: bool = False) -> DataFrame:
    """One row per kept slot: total, movement shares, min-max total and the vector.

    total_trf sums every filled movement of the slot (``legacy_total`` leaves out
    the LEFT movement of the intersection's greatest camera id); slots whose total
    is not above 0 are dropped. ``features`` holds the shares in camera order
    (GO, LEFT per camera) followed by the total scaled to [0, 1] within the
    intersection and day type.
    """
    counted = F.when(F.col("last_left"), F.lit(0.0)).otherwise(F.col("filled")) \
        if legacy_total else F.col("filled")
    moves = (imputed.groupBy(*SLOT_KEYS)
             .agg(F.array_sort(F.collect_list(F.struct(
                 "movement_index", "cctv_id", "movement", "filled",
                 counted.alias("counted")))).alias("moves")))
    # Summed left to right in camera order, so equal slots get bit-equal totals
    # whatever order the rows arrived in.
    total = F.aggregate("moves", F.lit(0.0), lambda acc, m: acc + m["counted"])
    per_slot = moves.withColumn("total_trf", total).where(F.col("total_trf") > 0)
    shares = F.transform("moves", lambda m: F.struct(
        m["cctv_id"].alias("cctv_id"), m["movement"].alias("movement"),
        m["filled"].alias("filled"),
        safe_share(m["filled"], F.col("total_trf")).alias("share")))
    group = Window.partitionBy("crsrd_id", "day_type")
    lo, hi = F.min("total_trf").over(group), F.max("total_trf").over(group)
    scaled = F.when(hi > lo, (F.col("total_trf") - lo) / (hi - lo)).otherwise(F.lit(0.0))
    out = per_slot.select(*SLOT_KEYS, "total_trf", shares.alias("movements"),
                          scaled.alias("scaled"))
    return (out.withColumn("features", F.concat(
        F.transform("movements", lambda m: m["share"]), F.array(F.col("scaled"))))
        # Flat copies of the movements, so grouped fits can carry them through.
        .withColumn("cams", F.transform("movements", lambda m: m["cctv_id"]))
        .withColumn("kinds", F.transform("movements", lambda m: m["movement"]))
        .withColumn("fills", F.transform("movements", lambda m: m["filled"])))


def movement_shares(vectors: DataFrame) -> DataFrame:
    """Each camera movement's share of its slot total, for every kept slot."""
    return (vectors.select("crsrd_id", "date", "hour", "minute",
                           F.explode("movements").alias("m"))
            .select("crsrd_id", "date", "hour", "minute", F.col("m.cctv_id"),
                    F.col("m.movement"), F.col("m.share")))
