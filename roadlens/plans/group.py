"""Shared time-of-day plans for groups of intersections.

Direction counts of each group's intersections are averaged into a 72-slot
(day type x hour) profile, turned into movement-share vectors, reduced by PCA
and clustered; the method (k-means or Ward) and plan count with the best
silhouette label the slots.

Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import silhouette_band
from roadlens.operators import direction_profiles as dp
from roadlens.operators import group_models as gm
from roadlens.sources.tables import read_table

BOM = "\ufeff"  # UTF-8 byte-order mark


def load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed direction counts (rejected rows keep a null ts)."""
    return dp.parse_direction_counts(read_table(spark, base_dir, "traffic_input"))


def load_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crsrd_sa")


def group_slot_vectors(counts: DataFrame, membership: DataFrame) -> DataFrame:
    """The 72 slot vectors of every group with counts."""
    hourly = dp.hourly_volumes(dp.accepted_counts(counts))
    return dp.group_slots(dp.typical_profile(hourly, membership))


def group_plans(counts: DataFrame, membership: DataFrame, max_tod: int = 10,
                variance: float = 0.9) -> DataFrame:
    """(sa, day_type, hour, tod_plan, method, k, score): 72 rows per group with counts."""
    if max_tod < 4:
        raise ValueError("max_tod must be at least 4, so that k = 3 is a candidate")
    return gm.plan_groups(group_slot_vectors(counts, membership), max_tod, variance)


def write_group_plans(plans: DataFrame, out_dir: str) -> None:
    """One CSV for all groups: byte-order mark, header, no index, sorted by sa, day_type, hour.

    A rerun replaces the file. The mark is written as the first character of
    the first header, which is what a UTF-8 BOM is.
    """
    table = plans.select(F.col("sa").alias(BOM + "sa"), "day_type", "hour", "tod_plan")
    # An exchange before the single file keeps the model fits spread over all tasks.
    (table.repartition(1).sortWithinPartitions(BOM + "sa", "day_type", "hour")
     .write.mode("overwrite").option("header", "true").csv(out_dir))


def run_group_plans(spark: SparkSession, base_dir: str, out_dir: str, max_tod: int = 10) -> None:
    plans = group_plans(load_counts(spark, base_dir), load_membership(spark, base_dir), max_tod)
    write_group_plans(plans, out_dir)


# ---------------------------------------------------------------- reports

def direction_counts_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted direction counts with calendar fields."""
    return dp.accepted_counts(load_counts(spark, base_dir))


def direction_counts_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direction counts whose stamp is missing or malformed, with the reason."""
    return dp.rejected_counts(load_counts(spark, base_dir))


def hourly_direction_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per intersection, direction, date and hour."""
    return dp.hourly_volumes(direction_counts_ingest(spark, base_dir))


def network_hourly_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per intersection, date and hour over all directions."""
    return dp.network_hourly_volumes(hourly_direction_volumes(spark, base_dir))


def group_membership_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct group memberships with each group's member count."""
    return dp.distinct_membership(load_membership(spark, base_dir))


def group_typical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hourly volume per group movement on the 72-slot grid."""
    return dp.typical_profile(hourly_direction_volumes(spark, base_dir),
                              load_membership(spark, base_dir))


def _slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_slot_vectors(load_counts(spark, base_dir), load_membership(spark, base_dir))


def group_volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot total and its share of the group's 72-slot total."""
    return _slots(spark, base_dir).select("sa", "day_type", "hour", "slot_total", "total_share")


def group_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement shares then volume share, x 100, per group slot."""
    return _slots(spark, base_dir).select("sa", "day_type", "hour", "features")


def group_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's slots with a column per movement share, by place, and the volume share."""
    return dp.profile_wide(group_typical_profile(spark, base_dir))


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return gm.pca_scores(_slots(spark, base_dir))


def group_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component scores of each group slot."""
    return _scores(spark, base_dir).select("sa", "day_type", "hour", "scores")


def group_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance share of each kept component."""
    return gm.pca_variance(_slots(spark, base_dir))


def group_kmeans_labels(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """K-means labels of each group's slots."""
    return gm.cluster_labels(_slots(spark, base_dir), "kmeans", k)


def group_ward_labels(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Ward labels of each group's slots."""
    return gm.cluster_labels(_slots(spark, base_dir), "ward", k).drop("wcss")


def group_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the volume-band labelling of each group."""
    return gm.silhouette_by_group(gm.ranked_labels(_slots(spark, base_dir)))


def cluster_sweep(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """Silhouette of every candidate clustering per group."""
    return gm.sweep(_slots(spark, base_dir), max_tod)


def group_tod_plan(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """Automatically chosen plan of every group slot."""
    return group_plans(load_counts(spark, base_dir), load_membership(spark, base_dir),
                       max_tod).select("sa", "day_type", "hour", "tod_plan")


def group_tod_choice(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """Method, plan count and score chosen per group."""
    plans = group_plans(load_counts(spark, base_dir), load_membership(spark, base_dir), max_tod)
    return plans.groupBy("sa").agg(F.first("method").alias("method"), F.first("k").alias("k"),
                                   F.first("score").alias("score"))


def ward_auto_plan(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """Plans chosen among Ward cuts only."""
    return gm.plan_groups(_slots(spark, base_dir), max_tod, methods=("ward",)).select(
        "sa", "day_type", "hour", "tod_plan", "k", "score")


def group_plan_quality(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """The chosen plans graded by silhouette band."""
    return group_tod_choice(spark, base_dir, max_tod).withColumn(
        "band", silhouette_band("score"))


def group_plan_transitions(spark: SparkSession, base_dir: str, max_tod: int = 10) -> DataFrame:
    """Hours at which a group's chosen plan changes within a day type.

    One row per (sa, day_type, hour) whose plan differs from the previous hour's:
    from_plan, to_plan. Hour 0 starts the day and is not a transition.
    """
    plans = group_plans(load_counts(spark, base_dir), load_membership(spark, base_dir), max_tod)
    w = Window.partitionBy("sa", "day_type").orderBy("hour")
    prev = F.lag("tod_plan").over(w)
    return (plans.select("sa", "day_type", "hour", prev.alias("from_plan"),
                         F.col("tod_plan").alias("to_plan"))
            .where(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("to_plan"))))
