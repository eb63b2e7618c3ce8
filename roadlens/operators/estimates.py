"""Estimates of traffic that nobody counted: silent cameras, and the coming week.

Both come with a proof: known values are hidden from the estimate and returned next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import day_type
from roadlens.operators.camera_volumes import MOVEMENTS, SLOT_KEYS, impute_rolling_mean

#: One camera day in so many is hidden.
HIDDEN_SHARE = 5
#: Vehicles that are added to both sides of a comparison with the usual traffic, so few vehicles say little.
STEADY = 20.0
#: Weight of a count for each week that it is older.
WEEKLY_DECAY = 0.8
#: Counts of the same weekday weigh so much more than those of other days of the same type.
SAME_WEEKDAY = 3.0
WEEK = 7


def silent_estimates(aligned: DataFrame) -> DataFrame:
    """Estimated volumes of silent camera movements, and of hidden ones next to what was counted.

    ``aligned`` has a row per observed slot and camera movement. One day in five of each camera is hidden,
    another one for each camera of an intersection. The estimate is the movement's mean
    volume at that half-hour on other dates of the day type, times how busy the intersection's other
    movements were in that slot compared with their own means. Without such dates it is the mean of the
    half-hour on all dates, then the ``moving_mean`` of neighbouring slots that plans are built with.
    """
    place = F.floor(F.col("movement_index") / len(MOVEMENTS))
    hidden = F.col("volume").isNotNull() & (F.pmod(F.unix_date("date") + place, F.lit(HIDDEN_SHARE)) == 0)
    masked = aligned.withColumn("counted", F.col("volume")).withColumn("volume", F.when(~hidden, F.col("volume")))
    filled = impute_rolling_mean(masked).withColumnRenamed("filled", "moving_mean")

    movement = ["crsrd_id", "cctv_id", "movement", "hour", "minute"]
    usual = F.avg("volume").over(Window.partitionBy(*movement, "day_type"))
    any_day = F.avg("volume").over(Window.partitionBy(*movement))
    slot = Window.partitionBy(*SLOT_KEYS)
    known = F.col("volume").isNotNull()
    busy = ((F.coalesce(F.sum("volume").over(slot), F.lit(0)) + STEADY)
            / (F.coalesce(F.sum(F.when(known, F.col("usual"))).over(slot), F.lit(0.0)) + STEADY))
    estimate = F.coalesce(F.coalesce("usual", "any_day") * F.col("busy"), "moving_mean")
    return (filled.withColumn("usual", usual).withColumn("any_day", any_day).withColumn("busy", busy).where(~known)
            .select("crsrd_id", "cctv_id", "movement", "date", "hour", "minute", F.col("counted").alias("volume"),
                    "moving_mean", F.greatest(estimate, F.lit(0.0)).alias("estimate")))


def weekly_forecast(hours: DataFrame) -> DataFrame:
    """Hourly volumes expected in the week after the last date, and in the last week from what came before.

    ``hours`` has crsrd_id, date, hour and volume. Each intersection has a row per date of both weeks and
    hour. The forecast is a mean of the same hour on dates of the same day type, in which newer dates and
    the same weekday weigh more; without such dates it is that of the hour, then of all hours. It is null
    if the intersection has no earlier counts.
    """
    ends = hours.agg(F.max("date").alias("last")).select(
        F.explode(F.array(F.date_sub("last", WEEK), F.col("last"))).alias("end"))  # two rows
    weight = F.pow(F.lit(WEEKLY_DECAY), F.floor(F.date_diff("end", "date") / WEEK))
    past = hours.join(F.broadcast(ends), F.col("date") <= F.col("end")).withColumn("weight", weight)
    sums = past.groupBy("crsrd_id", "end", F.weekday("date").alias("weekday"), "hour").agg(
        F.sum(F.col("weight") * F.col("volume")).alias("total"), F.sum("weight").alias("weights"))

    days = ends.withColumn("date", F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", WEEK)))).withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23))))  # 336 rows
    grid = hours.select("crsrd_id").distinct().join(F.broadcast(days)).withColumns(
        {"weekday": F.weekday("date"), "day_type": day_type("date")})
    cells = grid.join(sums, ["crsrd_id", "end", "weekday", "hour"], "left")

    def mean(keys: list[str], extra: float = 0.0):
        all_of = lambda c: F.sum(c).over(Window.partitionBy("crsrd_id", "end", *keys)) + F.coalesce(c, F.lit(0.0)) * extra
        return F.try_divide(all_of("total"), all_of("weights"))

    forecast = F.coalesce(mean(["hour", "day_type"], SAME_WEEKDAY - 1), mean(["hour"]), mean([]))
    return (cells.withColumn("forecast", F.greatest(forecast, F.when(forecast.isNotNull(), 0.0)))
            .join(hours.select("crsrd_id", "date", "hour", "volume"), ["crsrd_id", "date", "hour"], "left")
            .select("crsrd_id", "date", "hour", "volume", "forecast"))
