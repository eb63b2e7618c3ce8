"""When watched sections were congested, and whether a signal retiming made them faster.

Travel times are counted per distinct value before anything is ranked, so a busy section
gives as many rows as it has different travel times, not as it has passages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import day_type
from roadlens.operators.passages import KEPT_CODE

#: A quarter-hour is congested when its median travel time exceeds this many times the free one.
CONGESTED = 2.0
#: One passage in so many is at least as fast as free flow.
FREE_SHARE = 20
QUARTER_S = 900
_EPOCH = dt.datetime(1970, 1, 1)


def watched_times(passages: DataFrame, sections: DataFrame, code: int = KEPT_CODE) -> DataFrame:
    """sect_nm, detected and trvl_tm of every passage of a watched section, each workbook row once.

    Only travel times above 0 with a valid detection time count; a section listed twice is one.
    """
    t = F.col("trvl_tm")
    pair = F.concat("before_rse_id", F.lit("-"), "rse_id")
    rows = (passages.where((F.col("error_cd") == code) & F.col("detected").isNotNull() & (t > 0) & ~F.isnan(t))
            .select("src_file", "src_row", pair.alias("sect_nm"), "detected", "trvl_tm"))
    return rows.join(sections.select("sect_nm").distinct(), "sect_nm").distinct().select("sect_nm", "detected", "trvl_tm")


def free_flow_times(times: DataFrame, share: int = FREE_SHARE) -> DataFrame:
    """free_s per section: the travel time of ascending rank ceil(n / ``share``) among its n passages."""
    values = times.groupBy("sect_nm", "trvl_tm").agg(F.count("*").alias("n"))
    rank = F.sum("n").over(Window.partitionBy("sect_nm").orderBy("trvl_tm"))
    total = F.sum("n").over(Window.partitionBy("sect_nm"))
    return (values.select("sect_nm", "trvl_tm", rank.alias("rank"), total.alias("total"))
            .where(F.col("rank") * share >= F.col("total")).groupBy("sect_nm").agg(F.min("trvl_tm").alias("free_s")))


def congestion_episodes(times: DataFrame, limit: float = CONGESTED) -> DataFrame:
    """Unbroken runs of congested quarter-hours per section.

    started and ended bound the run, ``passages`` counts its rows and ``worst`` is its greatest
    median over the section's free-flow time. A quarter-hour without passages ends a run.
    """
    quarter = F.floor(F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("detected")) / QUARTER_S)
    slots = times.groupBy("sect_nm", quarter.alias("quarter")).agg(F.median("trvl_tm").alias("median_s"), F.count("*").alias("n"))
    congested = slots.join(free_flow_times(times), "sect_nm").where(F.col("median_s") > F.col("free_s") * limit)
    # quarter-hours in a row keep their distance to their rank
    run = F.col("quarter") - F.row_number().over(Window.partitionBy("sect_nm").orderBy("quarter"))
    at = lambda q: F.timestamp_add("SECOND", q * QUARTER_S, F.lit(_EPOCH).cast("timestamp_ntz"))
    return congested.withColumn("run", run).groupBy("sect_nm", "run", "free_s").agg(
        F.min("quarter").alias("low"), F.max("quarter").alias("high"), F.sum("n").alias("passages"), F.max("median_s").alias("most")).select(
        "sect_nm", at(F.col("low")).alias("started"), at(F.col("high") + 1).alias("ended"), "passages", "free_s",
        (F.col("most") / F.col("free_s")).alias("worst"))


def retiming_effect(times: DataFrame, changed: dt.date) -> DataFrame:
    """Travel times before and from ``changed`` on, per section, day type and hour with passages on both sides.

    ``faster`` is the share of (before, after) pairs in which the later passage took less time, equal
    times counting half. ``z`` tells how far that is from chance, in standard deviations of the rank-sum
    test with its correction for ties; it is null if all times are equal.
    """
    key = ["sect_nm", "day_type", "hour"]
    after = F.to_date("detected") >= F.lit(changed)
    rows = times.select("sect_nm", day_type(F.to_date("detected")).alias("day_type"), F.hour("detected").alias("hour"), "trvl_tm",
                        after.alias("after"))
    one_if = lambda side: F.count_if(F.col("after") == side)
    values = rows.groupBy(*key, "trvl_tm").agg(one_if(False).alias("b"), one_if(True).alias("a"))
    smaller = F.sum("a").over(Window.partitionBy(*key).orderBy("trvl_tm")) - F.col("a")
    side_median = lambda side: F.median(F.when(F.col("after") == side, F.col("trvl_tm")))
    medians = rows.groupBy(*key).agg(side_median(False).alias("before_s"), side_median(True).alias("after_s"))

    t, total = (F.col("a") + F.col("b")).cast("double"), lambda c: F.sum(c.cast("double"))
    pairs = values.withColumn("smaller", smaller).groupBy(*key).agg(
        F.sum("b").alias("before_n"), F.sum("a").alias("after_n"),
        total(F.col("b") * (F.col("smaller") + F.col("a") / 2)).alias("wins"), total(t * t * t - t).alias("ties"))
    m, n = F.col("before_n").cast("double") * F.col("after_n"), (F.col("before_n") + F.col("after_n")).cast("double")
    spread = F.sqrt(m / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    faster = F.col("wins") / m
    z = F.when(F.col("ties") < n * n * n - n, (faster - 0.5) * m / spread)
    return pairs.where("before_n > 0 and after_n > 0").join(medians, key).select(
        *key, "before_n", "after_n", "before_s", "after_s", faster.alias("faster"), z.alias("z"))
