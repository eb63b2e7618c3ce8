"""Count sheets for junction design: turning counts of each intersection's busiest hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize
from roadlens.sources.schemas import VEHICLE_CLASSES

TURNS = ("go", "right", "left")
HEAVY_CLASSES = ("truck", "bus")
QUARTERS = 96  # quarter-hours of a day
HOUR = 4       # quarter-hours of an hour


def _vehicles(turn: str, classes: tuple[str, ...] | list[str]) -> Column:
    return F.sum(reduce(lambda a, b: a + b, [F.coalesce(F.col(f"{turn}_{c}"), F.lit(0)) for c in classes])).cast("long")


def quarter_hour_turns(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Vehicles and heavy vehicles per master camera, date, quarter-hour (0 to 95) and turn.

    ``turns`` has one item (turn, vehicles, heavy) for each of TURNS. All rows of the log count; missing counts are 0.
    """
    rows = log.join(cameras, "cctv_id").withColumns({
        "date": F.to_date("reg_dt"), "quarter": (F.hour("reg_dt") * HOUR + F.floor(F.minute("reg_dt") / 15)).cast("int")})
    sums = [column for turn in TURNS for column in (_vehicles(turn, VEHICLE_CLASSES).alias(turn),
                                                    _vehicles(turn, HEAVY_CLASSES).alias(f"{turn}_heavy"))]
    turns = F.array(*[F.struct(F.lit(t).alias("turn"), F.col(t).alias("vehicles"), F.col(f"{t}_heavy").alias("heavy")) for t in TURNS])
    return rows.groupBy("crsrd_id", "cctv_id", "date", "quarter").agg(*sums).select(
        "crsrd_id", "cctv_id", "date", "quarter", turns.alias("turns"))


def busiest_hours(quarters: DataFrame) -> DataFrame:
    """The hour with most vehicles of each intersection and date, the earliest of equal ones.

    Hours begin at any quarter-hour and end on the same date. ``peak_factor`` is the hour's volume over four
    times that of its busiest quarter-hour. Dates without vehicles are left out.
    """
    volume = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["vehicles"])
    totals = quarters.groupBy("crsrd_id", "date", "quarter").agg(F.sum(volume).alias("volume"))
    # each quarter-hour counts towards the hours that hold it
    firsts = F.sequence(F.greatest(F.col("quarter") - (HOUR - 1), F.lit(0)), F.least("quarter", F.lit(QUARTERS - HOUR)))
    hours = totals.select("crsrd_id", "date", "volume", F.explode(firsts).alias("first")).groupBy("crsrd_id", "date", "first").agg(
        F.sum("volume").alias("volume"), F.max("volume").alias("peak"))
    best = F.max(F.struct("volume", (-F.col("first")).alias("early"), "peak")).alias("best")
    return (hours.groupBy("crsrd_id", "date").agg(best).where("best.volume > 0")
            .select("crsrd_id", "date", (-F.col("best.early")).alias("first"), F.col("best.volume").alias("hour_volume"),
                    (F.col("best.volume") / (F.col("best.peak") * HOUR)).alias("peak_factor")))


def turning_count_sheet(log: DataFrame, master: DataFrame) -> DataFrame:
    """Vehicles per camera and turn in the busiest hour of each intersection and date.

    Every master camera of the intersection has a row per turn, with zeros if it was silent in that hour.
    """
    cameras = master.select("cctv_id", "crsrd_id")
    quarters = materialize(quarter_hour_turns(log, cameras))
    sheets = busiest_hours(quarters).join(cameras, "crsrd_id")
    counted = quarters.select("cctv_id", "date", "quarter", F.inline("turns"))
    in_hour = (sheets.select("cctv_id", "date", "first").join(counted, ["cctv_id", "date"])
               .where(F.col("quarter").between(F.col("first"), F.col("first") + HOUR - 1))
               .groupBy("cctv_id", "date", "turn").agg(F.sum("vehicles").alias("vehicles"), F.sum("heavy").alias("heavy")))
    started = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("first") * 15)
    return (sheets.withColumn("turn", F.explode(F.array(*map(F.lit, TURNS))))
            .join(in_hour, ["cctv_id", "date", "turn"], "left")
            .select("crsrd_id", "date", started.alias("started"), "cctv_id", "turn",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("vehicles", "heavy")], "hour_volume", "peak_factor"))
