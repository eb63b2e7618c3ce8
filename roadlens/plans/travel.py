"""Travel times between roadside readers.

For chosen dates and a time window, passages touching the watched readers with
the kept processing code are labelled with their directed section, reduced to
each vehicle's first passage per date and section, and summarised: daily
counts, per-section statistics, box-plot numbers and outliers. Network-wide
reader volumes, data-quality checks and approximate dashboard figures use the
same typed passage table.

Every function taking ``(spark, base_dir)`` reads the tables from ``base_dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import date_span, listed_dates
from roadlens.operators import passages as ps
from roadlens.session import materialize
from roadlens.sources.tables import read_table


def load_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed passage table, one row per workbook row."""
    return ps.passage_table(read_table(spark, base_dir, "rse_passages"))


def load_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed passages row for row, copies of a workbook row included.

    Copies are identical, so any row-wise filter keeps all copies or none:
    filtering these rows and de-duplicating afterwards gives the same result as
    filtering the de-duplicated table, while shuffling only the rows that pass.
    """
    return ps.typed_passages(read_table(spark, base_dir, "rse_passages"))


def _once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["src_file", "src_row"])


def load_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rse_sections")


def travel_time_report(passages: DataFrame, sections: DataFrame,
                       dates: Sequence[dt.date] | None = None,
                       spots: Sequence[str] | None = None,
                       start: int = ps.WINDOW_START, end: int = ps.WINDOW_END,
                       code: int = ps.KEPT_CODE, reuse: bool = True) -> dict[str, DataFrame]:
    """The four outputs of the travel-time report.

    ``daily``: passages and vehicles per date before section matching;
    ``sections``: per date x section statistics, ordered by date then section;
    ``boxes``: box-plot numbers; ``outliers``: passages beyond the whiskers.
    ``dates=None`` covers every date from the first to the last valid detection.
    ``passages`` may hold copies of a workbook row (as from :func:`load_rows`);
    they are removed after filtering. ``reuse`` stores the first passages once
    for the outputs that share them; leave it on when writing all four.
    """
    span = (date_span(passages, "now_date") if dates is None
            else listed_dates(passages.sparkSession, dates))
    filtered = _once(ps.filter_passages(passages, sections, dates, start, end, spots, code))
    first = ps.first_passages(ps.label_sections(filtered, sections))
    if reuse:
        # First passages feed three outputs and the two passes of the box numbers.
        first = materialize(first)
    boxes = ps.box_stats(first)
    return {
        "daily": ps.daily_counts(filtered, span).orderBy("date"),
        "sections": ps.section_travel_stats(first, sections, span).orderBy("date", "sect_seq"),
        "boxes": boxes,
        "outliers": ps.outliers(first, boxes),
    }


def write_travel_time_report(report: dict[str, DataFrame], out_dir: str) -> None:
    """Write each output as Parquet under ``out_dir/<name>``, replacing earlier runs."""
    for name, df in report.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


# ---------------------------------------------------------------- reports

def passage_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed passages, one row per workbook row."""
    return load_passages(spark, base_dir).select(*ps.INGEST_COLUMNS)


def _filtered(spark: SparkSession, base_dir: str, **window) -> DataFrame:
    rows = load_rows(spark, base_dir)
    return _once(ps.filter_passages(rows, load_sections(spark, base_dir), **window))


def filtered_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages in the morning window at the watched readers with the kept code."""
    return _filtered(spark, base_dir).select(
        "src_file", "src_row", "now_date", "now_hms", "obe_id", "before_rse_id", "rse_id",
        "trvl_tm")


def section_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered passages labelled with their watched directed section."""
    sections = load_sections(spark, base_dir)
    return ps.label_sections(_filtered(spark, base_dir), sections).select(
        "src_file", "src_row", "now_date", "obe_id", "sect_seq", "sect_nm", "trvl_tm")


def _first(spark: SparkSession, base_dir: str, reused: bool = False) -> DataFrame:
    sections = load_sections(spark, base_dir)
    first = ps.first_passages(ps.label_sections(_filtered(spark, base_dir), sections))
    return materialize(first) if reused else first


def first_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's first passage per date and section, in workbook order."""
    return _first(spark, base_dir).select(
        "now_date", "obe_id", "sect_nm", "trvl_tm", "src_file", "src_row")


def daily_passage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages and vehicles per date after the filters, before section matching."""
    rows = load_rows(spark, base_dir)
    filtered = _once(ps.filter_passages(rows, load_sections(spark, base_dir)))
    return ps.daily_counts(filtered, date_span(rows, "now_date"))


def section_travel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date and watched section: vehicles, passages, sum, mean, median travel time."""
    report = travel_time_report(load_rows(spark, base_dir), load_sections(spark, base_dir),
                                reuse=False)
    return report["sections"]


def section_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of first-passage travel times per date and section."""
    return ps.box_stats(_first(spark, base_dir, reused=True))


def section_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First passages beyond the whiskers of their date and section."""
    first = _first(spark, base_dir, reused=True)
    return ps.outliers(first, ps.box_stats(first))


def section_hourly_travel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's statistics for every hour of the day instead of one window."""
    sections = load_sections(spark, base_dir)
    filtered = _filtered(spark, base_dir, start=None, end=None)
    hourly = filtered.withColumn("hour", F.floor(F.col("now_hms") / 10000).cast("int"))
    first = ps.first_passages(ps.label_sections(hourly, sections), extra_keys=["hour"])
    return first.groupBy("now_date", "hour", "sect_nm").agg(
        ps.vehicles().alias("vehicles"), F.count("obe_id").alias("passages"),
        F.avg("trvl_tm").alias("mean_tt"), F.median("trvl_tm").alias("median_tt"),
    ).withColumnRenamed("now_date", "date")


def reader_daily_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections, distinct vehicles and mean travel time per reader and date."""
    p = load_passages(spark, base_dir).where(F.col("now_date").isNotNull())
    return p.groupBy(F.col("now_date").alias("date"), "rse_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("obe_id").alias("vehicles"),
        F.avg("trvl_tm").alias("mean_tt"))


def approx_daily_vehicles(spark: SparkSession, base_dir: str,
                          relative_error: float = 0.01) -> DataFrame:
    """Detections and HyperLogLog++ distinct-vehicle estimate per reader and date."""
    p = load_passages(spark, base_dir).where(F.col("now_date").isNotNull())
    return p.groupBy(F.col("now_date").alias("date"), "rse_id").agg(
        F.count(F.lit(1)).alias("passages"),
        F.approx_count_distinct("obe_id", relative_error).cast("long").alias("vehicles_est"))


def passage_error_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages per detection date and processing code, with the code's share of the date."""
    counts = load_passages(spark, base_dir).groupBy(
        F.col("now_date").alias("date"), "error_cd").agg(F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy("date")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def late_passages(spark: SparkSession, base_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Detections registered more than ``threshold_s`` seconds after they happened."""
    p = load_rows(spark, base_dir)
    delay = F.timestamp_diff("SECOND", F.col("detected"), F.col("reg_ts"))
    late = (p.where(F.col("detected").isNotNull() & F.col("reg_ts").isNotNull())
            .withColumn("delay_s", delay.cast("long"))
            .where(F.col("delay_s") > threshold_s))
    return _once(late).select("src_file", "src_row", "rse_id", "detected", "delay_s")


def passage_stamp_check(spark: SparkSession, base_dir: str, tolerance_s: float = 1.0) -> DataFrame:
    """Passages whose supplied travel time disagrees with their two detection stamps."""
    p = load_rows(spark, base_dir)
    gap = F.timestamp_diff("SECOND", F.col("before_detected"), F.col("detected")).cast("long")
    off = (p.where(F.col("before_detected").isNotNull() & F.col("detected").isNotNull()
                   & F.col("trvl_tm").isNotNull())
           .withColumn("gap_s", gap)
           .where(F.abs(F.col("trvl_tm") - F.col("gap_s")) > tolerance_s))
    return _once(off).select("src_file", "src_row", "obe_id", "trvl_tm", "gap_s")


def _all_day_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Section passages over the whole day, no per-vehicle reduction, with travel time."""
    rows = ps.filter_passages(load_rows(spark, base_dir), load_sections(spark, base_dir),
                              start=None, end=None)
    labelled = ps.label_sections(rows.where(F.col("trvl_tm").isNotNull()),
                                 load_sections(spark, base_dir))
    return _once(labelled)


def approx_section_quartiles(spark: SparkSession, base_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of travel time per date and section over the whole day."""
    q = F.percentile_approx("trvl_tm", [0.25, 0.5, 0.75], accuracy)
    return (_all_day_sections(spark, base_dir)
            .groupBy(F.col("now_date").alias("date"), "sect_nm")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("date", "sect_nm", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def approx_section_hourly_percentiles(spark: SparkSession, base_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median, 85th and 95th percentile per section and hour over all dates."""
    q = F.percentile_approx("trvl_tm", [0.5, 0.85, 0.95], accuracy)
    hour = F.floor(F.col("now_hms") / 10000).cast("int")
    return (_all_day_sections(spark, base_dir)
            .groupBy("sect_nm", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sect_nm", "hour", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p85"), F.col("q")[2].alias("p95")))


def section_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed over each watched section per date, from first passages over the whole day.

    speed = section length / travel time (km/h), for first passages with a
    positive travel time; reports n, the exact median and the mean speed, and
    the median travel time. The section length comes from the section table.
    """
    sections = load_sections(spark, base_dir)
    rows = _filtered(spark, base_dir, start=None, end=None)
    first = ps.first_passages(ps.label_sections(rows, sections))
    lengths = sections.select("sect_nm", "length_m")
    timed = (first.where(F.col("trvl_tm") > 0).join(lengths, "sect_nm")
             .withColumn("speed_kmh", F.col("length_m") / F.col("trvl_tm") * 3.6))
    return timed.groupBy(F.col("now_date").alias("date"), "sect_nm", "length_m").agg(
        F.count(F.lit(1)).alias("n"), F.median("speed_kmh").alias("median_kmh"),
        F.avg("speed_kmh").alias("mean_kmh"), F.median("trvl_tm").alias("median_tt"))


def section_travel_time_index(spark: SparkSession, base_dir: str,
                              free_flow_quantile: float = 0.05) -> DataFrame:
    """Congestion index per date and watched section: median travel time over free flow.

    From first passages over the whole day with a positive travel time. Free
    flow is the ``free_flow_quantile`` travel time of the section over all
    dates (linear interpolation); index = the date's median / free flow.
    """
    sections = load_sections(spark, base_dir)
    rows = _filtered(spark, base_dir, start=None, end=None)
    timed = ps.first_passages(ps.label_sections(rows, sections)).where(F.col("trvl_tm") > 0)
    daily = timed.groupBy(F.col("now_date").alias("date"), "sect_nm").agg(
        F.count(F.lit(1)).alias("n"), F.median("trvl_tm").alias("median_tt"))
    free = timed.groupBy("sect_nm").agg(
        F.percentile("trvl_tm", free_flow_quantile).alias("free_flow_tt"))
    return daily.join(free, "sect_nm").select(
        "date", "sect_nm", "n", "median_tt", "free_flow_tt",
        F.try_divide("median_tt", "free_flow_tt").alias("index"))


def reader_pair_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per directed reader pair (previous reader to current) per date and hour.

    Every pair seen, watched or not, to find sections worth watching: passages,
    distinct vehicles and mean supplied travel time, any processing code.
    """
    rows = load_rows(spark, base_dir).where(
        F.col("now_date").isNotNull() & F.col("before_rse_id").isNotNull())
    hour = F.floor(F.col("now_hms") / 10000).cast("int")
    return (_once(rows).groupBy(F.col("now_date").alias("date"), hour.alias("hour"),
                                "before_rse_id", "rse_id")
            .agg(F.count(F.lit(1)).alias("passages"),
                 F.count_distinct("obe_id").alias("vehicles"),
                 F.avg("trvl_tm").alias("mean_tt")))


def road_daily_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections, distinct vehicles and reporting readers per road and detection date.

    Readers are mapped to roads through the reader table; detections at a reader
    missing from it are kept under a null road, so totals stay whole.
    """
    rows = load_rows(spark, base_dir).where(F.col("now_date").isNotNull())
    roads = read_table(spark, base_dir, "rse_readers").select("rse_id", "road_nm")
    return (_once(rows).join(roads, "rse_id", "left")
            .groupBy(F.col("now_date").alias("date"), "road_nm")
            .agg(F.count(F.lit(1)).alias("passages"),
                 F.count_distinct("obe_id").alias("vehicles"),
                 F.count_distinct("rse_id").alias("readers")))
