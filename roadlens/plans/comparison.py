"""Reports that hold counts and plans against each other, to find what no longer fits.

Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import count_checks as cc
from roadlens.operators.plan_fit import latest_plan_fit
from roadlens.plans import group, intersection


def count_source_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Camera counts next to direction counts per intersection and hour."""
    return cc.compare_sources(intersection.camera_slot_volumes(spark, base_dir), group.network_hourly_volumes(spark, base_dir))


def holiday_like_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which day type the traffic of each intersection and date resembled."""
    return cc.like_day_type(group.network_hourly_volumes(spark, base_dir))


def intersection_group_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group whose daily rhythm matches each intersection's best."""
    profiles = cc.calendar_profiles(group.hourly_direction_volumes(spark, base_dir))
    return cc.best_groups(profiles, group.load_membership(spark, base_dir))


def latest_week_plan_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan that fits each half-hour of the latest week best, and the one learned before it."""
    return latest_plan_fit(intersection.intersection_vectors(*intersection.load_inputs(spark, base_dir)))
