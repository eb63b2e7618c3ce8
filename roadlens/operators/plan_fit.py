"""Fit of a learned timetable to newer traffic: plans learned from history, applied to the latest days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.intersection_models import GROUP, modal_plan, ranked_labels
from roadlens.session import materialize

#: Distances closer than this are equal.
TIE = 1e-9


def latest_plan_fit(vectors: DataFrame, days: int = 7) -> DataFrame:
    """The best fitting plan of every half-hour of the last ``days`` dates, next to the planned one.

    ``vectors`` are slot vectors with total_trf and features, whose last element is the scaled total. All
    that is learned comes from earlier dates: the bounds of the total, the volume-band labels, their mean
    vectors and the vote for each half-hour. ``best`` is the label with the nearest mean vector (of equally
    near ones the lower), ``planned`` the voted one. What history doesn't tell is null.
    """
    columns = [*GROUP, "date", "hour", "minute", "total_trf", "features"]
    slots = materialize(vectors.select(*columns))
    first_new = F.date_sub(F.max("date"), days - 1)
    slots = slots.join(F.broadcast(slots.agg(first_new.alias("first_new"))))  # a single row
    past = F.col("date") < F.col("first_new")
    bounds = slots.where(past).groupBy(*GROUP).agg(F.min("total_trf").alias("low"), F.max("total_trf").alias("high"))
    scaled = F.coalesce(F.try_divide(F.col("total_trf") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    shares = F.slice("features", F.lit(1), F.size("features") - 1)
    slots = slots.join(bounds, GROUP, "left").withColumn("features", F.concat(shares, F.array(scaled)))

    labelled = materialize(ranked_labels(slots.where(past)))
    means = (labelled.select(*GROUP, "label", F.posexplode("features").alias("place", "value"))
             .groupBy(*GROUP, "label", "place").agg(F.avg("value").alias("value"))
             .groupBy(*GROUP, "label").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("centre")))
    centres = means.groupBy(*GROUP).agg(F.array_sort(F.collect_list(F.struct("label", F.col("centre.value").alias("centre")))).alias("centres"))
    distance = lambda centre: F.sqrt(F.aggregate(F.zip_with("features", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda x, y: x + y))
    fits = F.transform("centres", lambda c: F.struct(distance(c["centre"]).alias("distance"), c["label"].alias("label")))
    # labels are in order, so the first of the equally near ones is the lowest
    best = F.get(F.filter("fits", lambda fit: fit["distance"] < F.array_min("fits")["distance"] + TIE), F.lit(0))
    planned = modal_plan(labelled).select(*GROUP, "hour", "minute", F.col("tod").alias("planned"))
    return (slots.where(~past).join(centres, GROUP, "left").withColumn("fits", fits).withColumn("fit", best)
            .join(planned, [*GROUP, "hour", "minute"], "left")
            .select("crsrd_id", "date", "day_type", "hour", "minute", F.col("fit.label").alias("best"), "fit.distance", "planned"))
