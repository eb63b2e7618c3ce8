"""Direction counts to the 72-slot typical profiles of intersection groups.

The raw 15-minute counts are reduced by partial + final aggregations, first to
hourly volumes per date, then to the mean per (movement, day type, hour) over
the dates that have data. Only then is group membership attached (a small,
map-side join), so an intersection in two groups is aggregated once. From there
every step keys on ``sa`` and reuses one hash partitioning, including the
grouped model fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import day_type, parse_strict_ts, reject_reason
from roadlens.functions.numeric import safe_share
from roadlens.session import materialize, shuffle_partitions

DAY_TYPES, HOURS = 3, 24
CALENDAR_SLOTS = DAY_TYPES * HOURS  # 72 (day type, hour) slots


def parse_direction_counts(raw: DataFrame) -> DataFrame:
    """Add ts (strict ``yyyy-MM-dd HH:mm:ss``), date, day_type and hour; ts null if rejected."""
    ts = parse_strict_ts("reg_dt")
    return raw.withColumn("ts", ts).select(
        "reg_dt", "ts", "crsrd_id", "dir", "trf", F.to_date("ts").alias("date"),
        day_type(F.to_date("ts")).alias("day_type"), F.hour("ts").alias("hour"))


def accepted_counts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ts").isNotNull()).select(
        "ts", "crsrd_id", "dir", "trf", "date", "day_type", "hour")


def rejected_counts(parsed: DataFrame) -> DataFrame:
    """The quarantine: rows whose stamp is missing or malformed, with the reason."""
    return parsed.where(F.col("ts").isNull()).select(
        "reg_dt", "crsrd_id", "dir", "trf", reject_reason("reg_dt").alias("reason"))


def hourly_volumes(accepted: DataFrame) -> DataFrame:
    """Vehicles per intersection, direction (as stored), date and hour; null trf counts 0."""
    return (accepted.where(F.col("crsrd_id").isNotNull() & F.col("dir").isNotNull())
            .groupBy("crsrd_id", "dir", "date", "day_type", "hour")
            .agg(F.sum(F.coalesce("trf", F.lit(0))).alias("volume")))


def network_hourly_volumes(hourly: DataFrame) -> DataFrame:
    """Vehicles per intersection, date and hour over all directions."""
    return hourly.groupBy("crsrd_id", "date", "day_type", "hour").agg(
        F.sum("volume").alias("volume"), F.count_distinct("dir").alias("directions"))


def distinct_membership(membership: DataFrame) -> DataFrame:
    """Distinct (sa, crsrd_id) pairs with the group's member count."""
    pairs = membership.select("sa", "crsrd_id").distinct()
    return pairs.withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("sa")).cast("long"))


def typical_profile(hourly: DataFrame, membership: DataFrame) -> DataFrame:
    """Mean hourly volume of each group movement on the full 72-slot grid, 0 where unseen.

    The mean is over the dates with a row for that (movement, day type, hour).
    """
    means = (hourly.groupBy("crsrd_id", "dir", "day_type", "hour")
             .agg(F.avg("volume").alias("mean_trf"))
             .groupBy("crsrd_id", "dir")
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 (F.col("day_type") * HOURS + F.col("hour")).alias("slot"), "mean_trf")))
                 .alias("means")))
    pairs = membership.select("sa", "crsrd_id").distinct()
    members = means.join(pairs, "crsrd_id").repartition(
        shuffle_partitions(hourly.sparkSession), "sa")
    dense = members.select("sa", "crsrd_id", "dir", "means",
                           F.explode(F.sequence(F.lit(0), F.lit(CALENDAR_SLOTS - 1))).alias("slot"))
    return dense.select(
        "sa", "crsrd_id", "dir",
        F.concat(F.col("crsrd_id").cast("string"), F.lit("-"), F.col("dir")).alias("movement"),
        (F.col("slot") / HOURS).cast("int").alias("day_type"),
        (F.col("slot") % HOURS).cast("int").alias("hour"),
        F.coalesce(F.try_element_at("means", F.col("slot")), F.lit(0.0)).alias("mean_trf"))


def group_slots(profile: DataFrame) -> DataFrame:
    """Per group slot: total, share of the group's total, and the feature vector.

    features = 100 x each movement's share of the slot total (movements in
    (crsrd_id, dir) order), then 100 x the slot's share of the group total.
    Day types are not weighted by how many days they have.
    """
    per_slot = profile.groupBy("sa", "day_type", "hour").agg(
        F.array_sort(F.collect_list(F.struct("crsrd_id", "dir", "mean_trf"))).alias("moves"))
    # Summed in movement order, so equal slots get bit-equal totals.
    per_slot = per_slot.withColumn("slot_total", F.aggregate(
        "moves", F.lit(0.0), lambda acc, m: acc + m["mean_trf"]))
    group_total = F.sum("slot_total").over(Window.partitionBy("sa"))
    share = safe_share("slot_total", group_total)
    with_share = per_slot.withColumn("total_share", share)
    features = F.concat(
        F.transform("moves", lambda m: safe_share(m["mean_trf"], F.col("slot_total")) * 100.0),
        F.array(F.col("total_share") * 100.0))
    return with_share.select("sa", "day_type", "hour", "slot_total", "total_share",
                             features.alias("features"))


def profile_wide(profile: DataFrame) -> DataFrame:
    """Each group's 72-slot feature matrix with one column per movement.

    ``share_1`` .. ``share_n`` are 100 x the movements' shares of the slot total, in the
    order of ``movements``, which names them (``crsrd_id-dir``); groups with fewer
    movements have nulls at the end. ``volume_share`` is 100 x the slot's share of the
    group total. Columns go by place, so any name is fine and groups don't widen each other.
    """
    profile = materialize(profile)
    names = profile.groupBy("sa").agg(F.array_sort(F.collect_set(F.struct("crsrd_id", "dir", "movement"))).alias("m"))
    width = names.agg(F.max(F.size("m"))).first()[0] or 0
    slots = group_slots(profile).join(names.select("sa", F.col("m.movement").alias("movements")), "sa")
    share = lambda i: F.when(F.size("movements") > i, F.get("features", F.lit(i)))
    return slots.select("sa", "day_type", "hour", "slot_total", "movements",
                        *[share(i).alias(f"share_{i + 1}") for i in range(width)],
                        F.element_at("features", -1).alias("volume_share"))


def write_direction_ingest(parsed: DataFrame, table_dir: str, quarantine_dir: str, load_id: str) -> None:
    """Write accepted counts by load and date, and rejected rows with their raw text by load.

    A rerun of a load replaces only its own rows.
    """
    for rows, path, parts in ((accepted_counts(parsed), table_dir, ["load_id", "date"]),
                              (rejected_counts(parsed), quarantine_dir, ["load_id"])):
        (rows.withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
