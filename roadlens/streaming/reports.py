"""Stream reports over a folder of tables: each streams the table to the end and
returns the maintained result.

Every run takes a fresh folder under the session's work root for its
checkpoints and sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import new_run_dir
from roadlens.sources.tables import read_table, read_table_stream
from roadlens.streaming import jobs


def camera_slot_volumes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hour camera volumes maintained from the loading log, two-hour lateness bound."""
    run = new_run_dir(spark, "camera_slot_volumes_stream")
    master = read_table(spark, base_dir, "cctv_master")
    jobs.await_all(jobs.start_camera_slot_volumes(
        read_table_stream(spark, base_dir, "cctv_log"), master, f"{run}/out", f"{run}/ckpt"))
    return jobs.read_camera_slot_volumes(spark, f"{run}/out")


def camera_log_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current camera log kept up to date from the loading stream."""
    run = new_run_dir(spark, "camera_log_stream_upsert")
    jobs.await_all(jobs.start_camera_log_upsert(
        read_table_stream(spark, base_dir, "cctv_log"), f"{run}/table", f"{run}/ckpt"))
    return jobs.read_camera_log_upsert(spark, f"{run}/table")


def direction_volumes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly direction volumes maintained from the count feed."""
    run = new_run_dir(spark, "direction_volumes_stream")
    jobs.await_all(jobs.start_direction_volumes(
        read_table_stream(spark, base_dir, "traffic_input"), f"{run}/out", f"{run}/ckpt"))
    return jobs.read_direction_volumes(spark, f"{run}/out")


def _landed_detections(spark: SparkSession, base_dir: str, name: str) -> str:
    run = new_run_dir(spark, name)
    jobs.await_all(jobs.start_unique_detections(
        read_table_stream(spark, base_dir, "rse_passages"), f"{run}/out", f"{run}/ckpt"))
    return f"{run}/out"


def reader_vehicles_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections and exact distinct vehicles per reader and date from the detection stream."""
    return jobs.read_reader_vehicles(spark, _landed_detections(spark, base_dir,
                                                               "reader_vehicles_stream"))


def section_travel_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour section travel counts from the detection stream, one-hour lateness bound."""
    run = new_run_dir(spark, "section_travel_stream")
    jobs.await_all(jobs.start_section_travel(
        read_table_stream(spark, base_dir, "rse_passages"),
        read_table(spark, base_dir, "rse_sections"), f"{run}/out", f"{run}/ckpt"))
    return jobs.read_section_travel(spark, f"{run}/out")


def first_passages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's first passage per date and watched section, deduplicated as rows arrive."""
    run = new_run_dir(spark, "first_passages_stream")
    jobs.await_all(jobs.start_first_passages(
        read_table_stream(spark, base_dir, "rse_passages"),
        read_table(spark, base_dir, "rse_sections"), f"{run}/out", f"{run}/ckpt"))
    return jobs.read_first_passages(spark, f"{run}/out")
