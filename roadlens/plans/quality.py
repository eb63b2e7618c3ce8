"""Data-quality, ingest and upkeep reports for the camera and membership tables.

Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import camera_log as cl
from roadlens.operators import direction_profiles as dp
from roadlens.sources.tables import read_table


def camera_master_load(spark: SparkSession, base_dir: str,
                       crsrd_ids: Sequence[int] | None = None) -> DataFrame:
    """Camera-to-intersection map with each intersection's camera count."""
    cams = cl.checked_master(read_table(spark, base_dir, "cctv_master"))
    if crsrd_ids is not None:
        cams = cams.where(F.col("crsrd_id").isin(list(crsrd_ids)))
    return cams


def camera_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Camera log rows with a time and a camera, plus their date partition."""
    return cl.split_log(read_table(spark, base_dir, "cctv_log"))[0]


def camera_log_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current reading per camera and interval (latest load wins)."""
    return cl.latest_readings(read_table(spark, base_dir, "cctv_log")).select(
        "cctv_id", "reg_dt", "ins_dt", "go_car", "right_car", "left_car", "versions")


def camera_log_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Camera intervals reported more than once: repeats and re-sends."""
    return cl.duplicate_intervals(read_table(spark, base_dir, "cctv_log"))


def camera_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of expected 5-minute readings per master camera and date."""
    log = read_table(spark, base_dir, "cctv_log")
    master = read_table(spark, base_dir, "cctv_master")
    return cl.completeness(log, master)


def orphan_camera_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged camera ids absent from the master."""
    return cl.orphan_readings(read_table(spark, base_dir, "cctv_log"),
                              read_table(spark, base_dir, "cctv_master"))


def membership_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grouped intersection: groups, rows, repeated rows, and presence elsewhere."""
    sa = read_table(spark, base_dir, "crsrd_sa")
    in_master = (read_table(spark, base_dir, "cctv_master").select("crsrd_id").distinct()
                 .withColumn("in_master", F.lit(True)))
    counts = dp.accepted_counts(dp.parse_direction_counts(
        read_table(spark, base_dir, "traffic_input")))
    has_counts = (counts.select("crsrd_id").where(F.col("crsrd_id").isNotNull()).distinct()
                  .withColumn("has_counts", F.lit(True)))
    per_id = sa.groupBy("crsrd_id").agg(
        F.count_distinct("sa").alias("groups"), F.count(F.lit(1)).alias("rows"))
    return (per_id.join(in_master, "crsrd_id", "left").join(has_counts, "crsrd_id", "left")
            .select("crsrd_id", "groups", "rows",
                    (F.col("rows") - F.col("groups")).alias("repeated"),
                    F.coalesce("in_master", F.lit(False)).alias("in_master"),
                    F.coalesce("has_counts", F.lit(False)).alias("has_counts")))
