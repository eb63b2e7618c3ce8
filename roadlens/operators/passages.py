"""Roadside-reader passages: ingest, filters, sections and travel-time statistics.

Skew: one reader may carry a large share of all detections and some vehicles
pass very often. Every statistic here is an aggregation with a partial
(map-side) phase on its grouping key; exact medians and quartiles use Spark's
``percentile``, whose buffer is a value-to-count map that also merges
partially. Whiskers are found by joining the small per-(date, section) table
back onto the passages instead of windowing a whole section into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.calendar import (compact_stamp_date, compact_stamp_hms,
                                         compact_stamp_ts, parse_strict_ts)
from roadlens.functions.numeric import round_half_even

# Processing code kept by the travel-time report (the report keeps it although
# it reads like an error code).
KEPT_CODE = 1305
# The report's default morning window, HHmmss, both ends included.
WINDOW_START, WINDOW_END = 93000, 103000


def passage_table(raw: DataFrame) -> DataFrame:
    """Typed passages with English names; a workbook row loaded twice appears once.

    Rows are dealt out before copies are dropped. Few rows have copies, so dropping some where the rows are
    read would only sort whole input files in memory.
    """
    return typed_passages(raw.repartition("src_file", "src_row").dropDuplicates(["src_file", "src_row"]))


def typed_passages(raw: DataFrame) -> DataFrame:
    """Typed passages with English names, row for row.

    Detection stamps are split into now_date and now_hms (null when the stamp is
    not a valid date) and kept whole as ``detected``; the registration text is
    parsed to reg_ts. Ids and travel times are kept as supplied.
    """
    now_date = compact_stamp_date("now_colct_ymdhms")
    return raw.select(
        "src_file", "src_row", parse_strict_ts("reg_ymdhms").alias("reg_ts"),
        "obe_id", "before_rse_id", "rse_id",
        F.col("before_colct_ymdhms").cast("long").alias("before_colct"),
        F.col("now_colct_ymdhms").cast("long").alias("now_colct"),
        now_date.alias("now_date"),
        F.when(now_date.isNotNull(), compact_stamp_hms("now_colct_ymdhms")).alias("now_hms"),
        F.col("before_now_trvl_tm").alias("trvl_tm"),
        F.col("before_now_process_error_cd").alias("error_cd"),
        compact_stamp_ts("now_colct_ymdhms").alias("detected"),
        compact_stamp_ts("before_colct_ymdhms").alias("before_detected"))


INGEST_COLUMNS = ["src_file", "src_row", "reg_ts", "obe_id", "before_rse_id", "rse_id",
                  "before_colct", "now_colct", "now_date", "now_hms", "trvl_tm", "error_cd"]


def section_readers(sections: DataFrame) -> DataFrame:
    """Every reader at either end of a watched section."""
    return (sections.select(F.col("before_rse_id").alias("reader"))
            .union(sections.select(F.col("rse_id").alias("reader"))).distinct())


def filter_passages(passages: DataFrame, sections: DataFrame,
                    dates: Sequence[dt.date] | None = None,
                    start: int | None = WINDOW_START, end: int | None = WINDOW_END,
                    spots: Sequence[str] | None = None,
                    code: int | None = KEPT_CODE) -> DataFrame:
    """Passages on the dates, inside [start, end] HHmmss, touching a spot, with ``code``.

    ``dates=None`` keeps every date with a valid stamp; ``start``/``end``/``code``
    None disable that test; ``spots=None`` means the readers of ``sections``. A
    passage touches a spot when its previous or current reader is one. The dates
    also bound the raw stamp, so a scan skips files and row groups of other days.
    """
    p = passages.where(F.col("now_date").isNotNull())
    if dates is not None:
        p = p.where(F.col("now_date").isin(list(dates)))
        if dates:
            first, last = (int(f"{d:%Y%m%d}") * 1_000_000 for d in (min(dates), max(dates)))
            p = p.where(F.col("now_colct").between(first, last + 999_999))
    if start is not None:
        p = p.where(F.col("now_hms") >= start)
    if end is not None:
        p = p.where(F.col("now_hms") <= end)
    if code is not None:
        p = p.where(F.col("error_cd") == code)
    if spots is not None:
        return p.where(F.col("before_rse_id").isin(list(spots)) | F.col("rse_id").isin(list(spots)))
    readers = section_readers(sections)
    # The watch list is small, so adaptive execution broadcasts it after
    # measuring it (and falls back to a shuffle join if it is not).
    hit_before = readers.select(F.col("reader").alias("before_rse_id"),
                                F.lit(True).alias("_hit_before"))
    hit_now = readers.select(F.col("reader").alias("rse_id"), F.lit(True).alias("_hit_now"))
    flagged = p.join(hit_before, "before_rse_id", "left").join(hit_now, "rse_id", "left")
    return (flagged.where(F.col("_hit_before") | F.col("_hit_now"))
            .drop("_hit_before", "_hit_now"))


def label_sections(passages: DataFrame, sections: DataFrame) -> DataFrame:
    """Keep passages whose ``before-current`` pair is a watched directed section.

    Direction matters, and a passage with a null reader never matches.
    """
    watch = sections.select("sect_seq", "sect_nm")
    pair = F.concat(F.col("before_rse_id"), F.lit("-"), F.col("rse_id"))
    return passages.join(watch, pair == F.col("sect_nm"))


def first_passages(labelled: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Each vehicle's first passage per date and section, first in workbook order.

    Order is (src_file by code point, src_row), not detection time. Rows with a
    null vehicle id on a date and section count as one vehicle.
    """
    keys = ["now_date", *extra_keys, "obe_id", "sect_nm"]
    first = F.min(F.struct("src_file", "src_row", "trvl_tm", "sect_seq")).alias("f")
    return (labelled.groupBy(*keys).agg(first)
            .select(*keys, "f.trvl_tm", "f.src_file", "f.src_row", "f.sect_seq"))


def vehicles(obe: str = "obe_id") -> F.Column:
    """Distinct vehicle ids, a null id counting as one more vehicle."""
    return (F.count_distinct(obe) + F.max(F.col(obe).isNull().cast("int"))).cast("long")


def daily_counts(filtered: DataFrame, span: DataFrame) -> DataFrame:
    """Passages (non-null ids) and vehicles per date of ``span``, 0 for dates without rows."""
    grid = span.select(F.explode("dates").alias("now_date"))
    stats = filtered.groupBy("now_date").agg(
        F.count("obe_id").alias("passages"), vehicles().alias("vehicles"))
    return (grid.join(stats, "now_date", "left")
            .select(F.col("now_date").alias("date"),
                    F.coalesce("passages", F.lit(0)).cast("long").alias("passages"),
                    F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles")))


def travel_stats(first: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Vehicles, passages, and count, sum, mean and exact median of travel time."""
    return first.groupBy(*keys).agg(
        vehicles().alias("vehicles"), F.count("obe_id").alias("passages"),
        F.count("trvl_tm").alias("n_times"),
        F.coalesce(F.sum("trvl_tm"), F.lit(0.0)).alias("sum_tt"),
        F.avg("trvl_tm").alias("mean_tt"), F.median("trvl_tm").alias("median_tt"))


def section_travel_stats(first: DataFrame, sections: DataFrame, span: DataFrame) -> DataFrame:
    """Statistics for every date of ``span`` and watched section, empty sections included."""
    # span is a single row
    grid = sections.crossJoin(span).select("sect_seq", "sect_nm", F.explode("dates").alias("now_date"))
    stats = travel_stats(first, ["now_date", "sect_nm"])
    zero = F.lit(0).cast("long")
    return (grid.join(stats, ["now_date", "sect_nm"], "left")
            .select(F.col("now_date").alias("date"), "sect_seq", "sect_nm",
                    F.coalesce("vehicles", zero).alias("vehicles"),
                    F.coalesce("passages", zero).alias("passages"),
                    F.coalesce("n_times", zero).alias("n_times"),
                    F.coalesce("sum_tt", F.lit(0.0)).alias("sum_tt"), "mean_tt", "median_tt"))


def box_stats(first: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per date and section over non-null travel times.

    Quartiles interpolate linearly; each whisker is the furthest value within
    ``whis`` IQR of the box, never inside the box.
    """
    timed = first.where(F.col("trvl_tm").isNotNull())
    quart = (timed.groupBy("now_date", "sect_nm")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("trvl_tm").alias("mean"),
                  F.percentile("trvl_tm", [0.25, 0.5, 0.75]).alias("q")))
    quart = quart.select("now_date", "sect_nm", "n", "mean", F.col("q")[0].alias("q1"),
                         F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("lo_fence", F.col("q1") - whis * iqr) \
                  .withColumn("hi_fence", F.col("q3") + whis * iqr)
    t = F.col("trvl_tm")
    reach = (timed.join(fences.select("now_date", "sect_nm", "lo_fence", "hi_fence"),
                        ["now_date", "sect_nm"])
             .groupBy("now_date", "sect_nm")
             .agg(F.min(F.when(t >= F.col("lo_fence"), t)).alias("lo_reach"),
                  F.max(F.when(t <= F.col("hi_fence"), t)).alias("hi_reach")))
    return (quart.join(reach, ["now_date", "sect_nm"])
            .select(F.col("now_date").alias("date"), "sect_nm", "n", "mean", "q1", "median",
                    "q3", F.least("lo_reach", "q1").alias("whisker_lo"),
                    F.greatest("hi_reach", "q3").alias("whisker_hi"),
                    round_half_even("median", 1).alias("median_label")))


def outliers(first: DataFrame, boxes: DataFrame) -> DataFrame:
    """Passages beyond their date and section's whiskers (equal is not beyond)."""
    b = boxes.select(F.col("date").alias("now_date"), "sect_nm", "whisker_lo", "whisker_hi")
    t = F.col("trvl_tm")
    return (first.join(b, ["now_date", "sect_nm"])
            .where(t.isNotNull() & ((t < F.col("whisker_lo")) | (t > F.col("whisker_hi"))))
            .select(F.col("now_date").alias("date"), "sect_nm", "obe_id", "trvl_tm",
                    "src_file", "src_row"))
