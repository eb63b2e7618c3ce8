"""Reports on how vehicles move through the network of roadside readers.

Sightings become trips, trips become demand between readers, and median travel times
become the fastest routes; watched sections get their congestion and the effect of a
signal retiming. Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import congestion as cg
from roadlens.operators import road_network as rn
from roadlens.operators import trips as tr
from roadlens.plans.travel import load_rows, load_sections
from roadlens.session import tasks_for
from roadlens.sources.tables import read_table

#: The day on which the signals of the network were retimed.
RETIMED = dt.date(2025, 3, 17)


def vehicle_trips(spark: SparkSession, base_dir: str, gap_s: int = tr.TRIP_GAP) -> DataFrame:
    """Each vehicle's trips, ended by a pause of more than ``gap_s`` seconds."""
    passages = load_rows(spark, base_dir)
    return tr.vehicle_trips(tr.vehicle_sightings(passages), gap_s, tasks_for(passages, tr.TASK_PASSAGES))


def origin_destination_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between readers per date and hour: the demand matrix of the network."""
    return tr.trip_flows(vehicle_trips(spark, base_dir))


def trip_flow_release(spark: SparkSession, base_dir: str, least: int = tr.LEAST_VEHICLES) -> DataFrame:
    """Travel flows for publication, merged until ``least`` vehicles share each."""
    return tr.released_flows(vehicle_trips(spark, base_dir), read_table(spark, base_dir, "rse_readers"), least)


def reader_fastest_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fastest route between any two readers by the links' median travel times."""
    links = rn.reader_links(load_rows(spark, base_dir)).select(
        F.col("before_rse_id").alias("start"), F.col("rse_id").alias("end"), F.col("seconds").alias("cost"))
    return rn.fastest_routes(links).select(
        F.col("start").alias("from_rse_id"), F.col("end").alias("to_rse_id"), F.col("cost").alias("seconds"), "route")


def demand_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load of each link if all trips took the fastest route, next to its observed passages."""
    return rn.assigned_demand(rn.reader_links(load_rows(spark, base_dir)), vehicle_trips(spark, base_dir))


def _watched(spark: SparkSession, base_dir: str) -> DataFrame:
    return cg.watched_times(load_rows(spark, base_dir), load_sections(spark, base_dir))


def congestion_episodes(spark: SparkSession, base_dir: str, limit: float = cg.CONGESTED) -> DataFrame:
    """When each watched section was congested, and how badly."""
    return cg.congestion_episodes(_watched(spark, base_dir), limit)


def retiming_effect(spark: SparkSession, base_dir: str, changed: dt.date = RETIMED) -> DataFrame:
    """Whether watched sections became faster from ``changed`` on, beyond chance."""
    return cg.retiming_effect(_watched(spark, base_dir), changed)
