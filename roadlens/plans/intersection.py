"""Intersection time-of-day plans from camera counts.

For every intersection, each half-hour of a weekday, Saturday and Sunday is
assigned one of k signal plans: dated half-hour traffic mixes are clustered
per (intersection, day type) and the label most often held across dates wins.
Each plan also gets a profile of camera-movement turning rates and its mean
total volume.

Every function taking ``(spark, base_dir)`` reads the network's tables from
``base_dir`` and returns one report as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.numeric import silhouette_band
from roadlens.operators import camera_volumes as cv
from roadlens.operators import intersection_models as im
from roadlens.session import materialize, new_run_dir
from roadlens.sources.profile_files import read_profile_files, write_profile_files
from roadlens.sources.tables import read_table


# ---------------------------------------------------------------- pipeline

def load_inputs(spark: SparkSession, base_dir: str,
                crsrd_ids: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The camera log and the camera-to-intersection map (optionally some intersections)."""
    log = read_table(spark, base_dir, "cctv_log")
    master = read_table(spark, base_dir, "cctv_master").select("cctv_id", "crsrd_id")
    if crsrd_ids is not None:
        master = master.where(F.col("crsrd_id").isin(list(crsrd_ids)))
    return log, master


def intersection_vectors(log: DataFrame, master: DataFrame, legacy_total: bool = False,
                         window: int = 24) -> DataFrame:
    """Kept dated half-hours with totals, filled movements and clustering vectors."""
    volumes = cv.camera_slot_volumes(log, master)
    imputed = cv.impute_rolling_mean(cv.aligned_movements(volumes, master), window)
    return cv.slot_vectors(imputed, legacy_total)


def labelled_slots(log: DataFrame, master: DataFrame, k: int = 4, legacy_total: bool = False,
                   seed: int = 10, carried: Sequence[str] = ()) -> DataFrame:
    """Kept dated half-hours with their k-means label, and the vector columns ``carried``."""
    if k < 2:
        raise ValueError("the number of plans k must be at least 2")
    return im.kmeans_labels(intersection_vectors(log, master, legacy_total), k, seed, carried)


def _plan_table(labelled: DataFrame) -> DataFrame:
    return im.modal_plan(labelled).select("crsrd_id", "day_type", "hour", "minute", "tod")


def intersection_plans(log: DataFrame, master: DataFrame, k: int = 4,
                       legacy_total: bool = False, seed: int = 10, reuse: bool = False
                       ) -> tuple[DataFrame, DataFrame]:
    """(plan table, plan profile) for every intersection in ``master``.

    Plan: (crsrd_id, day_type, hour, minute, tod). Profile: (crsrd_id, day_type,
    tod, cctv_id, movement, rate, total_trf), built from the dated-slot labels.
    With ``reuse`` (both outputs wanted) the labelled slots are stored once, so
    the model fit is not run twice.
    """
    labelled = labelled_slots(log, master, k, legacy_total, seed, im.PROFILED)
    if reuse:
        labelled = materialize(labelled)
    return _plan_table(labelled), im.plan_profile(labelled)


def write_intersection_plans(plan: DataFrame, profile: DataFrame, out_dir: str) -> None:
    """One plan file and one profile file per intersection, with a header, and the profile as a wide file in ``wide``.

    Rewrites only the intersections present (dynamic partition overwrite), so a
    rerun replaces their files and never appends.
    """
    out = out_dir.rstrip("/")
    for name, df, order in (("plan", plan, ["day_type", "hour", "minute"]),
                            ("profile", profile, ["day_type", "tod", "cctv_id", "movement"])):
        (df.repartition("crsrd_id").sortWithinPartitions("crsrd_id", *order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", "true").partitionBy("crsrd_id").csv(f"{out}/{name}"))
    write_profile_files(profile, f"{out}/wide")


def run_intersection_plans(spark: SparkSession, base_dir: str, out_dir: str, k: int = 4,
                           crsrd_ids: Sequence[int] | None = None,
                           legacy_total: bool = False) -> None:
    """Read, plan and write every (or the listed) intersection(s)."""
    log, master = load_inputs(spark, base_dir, crsrd_ids)
    plan, profile = intersection_plans(log, master, k, legacy_total, reuse=True)
    write_intersection_plans(plan, profile, out_dir)


# ---------------------------------------------------------------- reports

def camera_slot_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Through and left volume per camera and half-hour, with intersection and day type."""
    return cv.camera_slot_volumes(*load_inputs(spark, base_dir))


def observed_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hours in which any camera of an intersection reported."""
    return cv.observed_slots(camera_slot_volumes(spark, base_dir))


def aligned_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every master camera movement in every observed slot, null where silent."""
    log, master = load_inputs(spark, base_dir)
    aligned = cv.aligned_movements(cv.camera_slot_volumes(log, master), master)
    return aligned.select("crsrd_id", "cctv_id", "movement", "date", "day_type", "hour",
                          "minute", "volume")


def imputed_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned movements with gaps filled by the centred 24-row mean, else 0."""
    log, master = load_inputs(spark, base_dir)
    aligned = cv.aligned_movements(cv.camera_slot_volumes(log, master), master)
    return cv.impute_rolling_mean(aligned).select(
        "crsrd_id", "cctv_id", "movement", "date", "day_type", "hour", "minute",
        "filled", "imputed")


def _vectors(spark: SparkSession, base_dir: str, legacy_total: bool = False) -> DataFrame:
    return intersection_vectors(*load_inputs(spark, base_dir), legacy_total=legacy_total)


def intersection_slot_totals(spark: SparkSession, base_dir: str,
                             legacy_total: bool = False) -> DataFrame:
    """Total filled volume of each kept half-hour (total above 0)."""
    return _vectors(spark, base_dir, legacy_total).select(
        "crsrd_id", "date", "day_type", "hour", "minute", "total_trf")


def movement_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each camera movement's share of its kept half-hour's total."""
    return cv.movement_shares(_vectors(spark, base_dir))


def scaled_slot_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot total min-max scaled within its intersection and day type."""
    return _vectors(spark, base_dir).select(
        "crsrd_id", "date", "day_type", "hour", "minute", "scaled")


def intersection_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clustering vector per kept half-hour: shares in camera order, then scaled total."""
    return _vectors(spark, base_dir).select(
        "crsrd_id", "date", "day_type", "hour", "minute", "total_trf", "features")


def intersection_kmeans_labels(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """K-means plan label of every kept dated half-hour."""
    return im.kmeans_labels(_vectors(spark, base_dir), k).select(
        "crsrd_id", "day_type", "date", "hour", "minute", "label", "wcss")


def _ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return im.ranked_labels(_vectors(spark, base_dir))


def modal_plan_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote across dates over volume-band labels, earliest-seen label winning ties."""
    return im.modal_plan(_ranked(spark, base_dir))


def plan_turning_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turning rates and mean totals per volume-band label."""
    return im.plan_profile(_ranked(spark, base_dir))


def plan_profile_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the profile of the volume-band labels as one wide file per intersection, and read the files back."""
    out_dir = new_run_dir(spark, "profile_files")
    write_profile_files(plan_turning_rates(spark, base_dir), out_dir)
    return read_profile_files(spark, out_dir)


def intersection_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact silhouette of the volume-band labelling per intersection and day type."""
    return im.silhouette_by_group(_ranked(spark, base_dir))


def approx_intersection_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled silhouette estimate of the volume-band labelling."""
    return im.silhouette_by_group(_ranked(spark, base_dir), estimate=True)


def intersection_k_search(spark: SparkSession, base_dir: str, max_k: int = 4) -> DataFrame:
    """Silhouette of each candidate k per intersection and day type."""
    return im.k_search(_vectors(spark, base_dir), max_k)


def tod_plan_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The voted half-hour plan table collapsed into signal-schedule intervals."""
    return im.plan_intervals(modal_plan_vote(spark, base_dir))


def intersection_tod_plan(spark: SparkSession, base_dir: str, k: int = 4,
                          crsrd_ids: Sequence[int] | None = None) -> DataFrame:
    """Voted k-means plan per intersection, day type and half-hour."""
    return _plan_table(labelled_slots(*load_inputs(spark, base_dir, crsrd_ids), k))


def intersection_tod_profile(spark: SparkSession, base_dir: str, k: int = 4,
                             crsrd_ids: Sequence[int] | None = None) -> DataFrame:
    """Turning rates and mean totals per k-means plan."""
    return intersection_plans(*load_inputs(spark, base_dir, crsrd_ids), k)[1]


def tod_profile_wide(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The k-means plan profile in the wide export layout."""
    return im.profile_wide(intersection_tod_profile(spark, base_dir, k))


def intersection_plan_quality(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """How clearly each intersection and day type's k-means plans separate.

    The silhouette of the k-means labelling (plain Euclidean distance on the slot
    vectors), graded strong / reasonable / weak / none by the silhouette bands.
    """
    labelled = im.kmeans_labels(_vectors(spark, base_dir), k, carried=["features"])
    return im.silhouette_by_group(labelled).withColumn("band", silhouette_band("score"))


def intersection_plan_stability(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """How firmly each half-hour holds its voted plan: the share of its dates that agree.

    stability = dates whose k-means label equals the voted plan / dates voting.
    """
    labelled = im.kmeans_labels(_vectors(spark, base_dir), k)
    return im.modal_plan(labelled).withColumn(
        "stability", F.col("votes") / F.col("dates"))
