"""Reports on traffic volumes for junction design and planning: count sheets, estimates and forecasts.

Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import camera_volumes as cv
from roadlens.operators.estimates import silent_estimates, weekly_forecast
from roadlens.operators.turning_counts import turning_count_sheet
from roadlens.plans import group, intersection


def turning_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turning counts and heavy vehicles per camera in the busiest hour of each intersection and date."""
    return turning_count_sheet(*intersection.load_inputs(spark, base_dir))


def silent_camera_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """What silent cameras would have counted, and the same for hidden readings as a proof."""
    log, master = intersection.load_inputs(spark, base_dir)
    return silent_estimates(cv.aligned_movements(cv.camera_slot_volumes(log, master), master))


def volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly traffic expected in the coming week, and for the latest known week next to its counts."""
    return weekly_forecast(group.network_hourly_volumes(spark, base_dir))
