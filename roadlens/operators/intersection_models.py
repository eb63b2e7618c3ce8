"""Plan labelling of intersection slots: grouped model fits, votes and profiles.

Models are fitted per (crsrd_id, day_type) with ``applyInPandas``: Spark groups
the slot vectors (bounded by 48 per day of the span) and each task fits one
intersection's matrix. Votes, profiles and schedules are native aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.calendar import hhmm, minute_of_day
from roadlens.functions.numeric import round_half_even, safe_share
from roadlens.operators import kernels
from roadlens.session import materialize

GROUP = ["crsrd_id", "day_type"]
SLOT_ORDER = ["date", "hour", "minute"]

LABEL_SCHEMA = "crsrd_id long, day_type int, date date, hour int, minute int, label int, wcss double"
#: What a plan profile needs of each labelled slot.
PROFILED = ("total_trf", "cams", "kinds", "fills")


def _matrix(pdf: pd.DataFrame, column: str = "features") -> np.ndarray:
    return np.vstack(pdf[column].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 0))


def kmeans_labels(vectors: DataFrame, k: int = 4, seed: int = 10, carried: Sequence[str] = ()) -> DataFrame:
    """K-means label of every kept dated slot, one model per intersection and day type.

    Labels are numbered 0.. by ascending mean total_trf, ties by earliest slot.
    The columns ``carried`` ride along, so profiles (PROFILED) and silhouettes
    (features) need no join back to the vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLOT_ORDER, kind="stable").reset_index(drop=True)
        labels, wcss = kernels.kmeans(_matrix(pdf), k, seed=seed)
        labels = kernels.order_clusters(labels, pdf["total_trf"].to_numpy())
        out = pdf[GROUP + SLOT_ORDER].assign(label=labels.astype("int32"), wcss=wcss)
        return pd.concat([out, pdf[list(carried)]], axis=1)

    needed = dict.fromkeys([*GROUP, *SLOT_ORDER, "total_trf", "features", *carried])
    types = dict(vectors.dtypes)
    schema = ", ".join([LABEL_SCHEMA, *(f"{c} {types[c]}" for c in carried)])
    return vectors.select(*needed).groupBy(*GROUP).applyInPandas(fit, schema)


def ranked_labels(vectors: DataFrame, n_labels: int = 4) -> DataFrame:
    """Deterministic stand-in labels: quantile bands of total_trf per group.

    Slots are ranked by total_trf, then date, hour, minute (r = 1..n), and
    label = floor(n_labels * (r - 1) / n). Useful as a reproducible labelling
    for checking votes, profiles and silhouettes independently of a model fit.
    """
    w = Window.partitionBy(*GROUP).orderBy("total_trf", *SLOT_ORDER)
    n = F.count(F.lit(1)).over(Window.partitionBy(*GROUP))
    label = F.floor(F.lit(n_labels) * (F.row_number().over(w) - 1) / n).cast("int")
    return vectors.withColumn("label", label)


def modal_plan(labelled: DataFrame) -> DataFrame:
    """Most frequent label across dates per half-hour; a tie goes to the label seen first.

    "First" is the label whose earliest date is earliest. votes counts the dates
    holding the winner, dates all dates voting.
    """
    per_label = (labelled.groupBy(*GROUP, "hour", "minute", "label")
                 .agg(F.count(F.lit(1)).alias("votes"), F.min("date").alias("first")))
    best = F.max(F.struct("votes", (-F.unix_date("first")).alias("early"), "label"))
    return (per_label.groupBy(*GROUP, "hour", "minute")
            .agg(best.alias("b"), F.sum("votes").alias("dates"))
            .select(*GROUP, "hour", "minute", F.col("b.label").alias("tod"),
                    F.col("b.votes").alias("votes"), "dates"))


def plan_profile(labelled_vectors: DataFrame) -> DataFrame:
    """Turning rate of each camera movement and mean total per (day type, plan).

    The rate is a ratio of means: the movement's mean filled volume over the
    plan's slots divided by the mean slot total, rounded half to even at two
    decimals.
    """
    moves = labelled_vectors.select(*GROUP, F.col("label").alias("tod"), "total_trf",
                                    F.explode(F.arrays_zip("cams", "kinds", "fills")).alias("m"))
    return (moves.groupBy(*GROUP, "tod", F.col("m.cams").alias("cctv_id"),
                          F.col("m.kinds").alias("movement"))
            .agg(F.avg("m.fills").alias("mean_volume"), F.avg("total_trf").alias("total_trf"))
            .select(*GROUP, "tod", "cctv_id", "movement",
                    round_half_even(safe_share("mean_volume", "total_trf"), 2).alias("rate"),
                    "total_trf"))


def silhouette_by_group(labelled_vectors: DataFrame, estimate: bool = False) -> DataFrame:
    """Silhouette of each (crsrd_id, day_type) labelling, plain Euclidean distance.

    Exact by default (every pair, computed in chunks inside the group's task).
    With ``estimate`` large groups are scored against a per-label sample.
    """
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        x, labels = _matrix(pdf), pdf["label"].to_numpy()
        s = kernels.silhouette_estimate(x, labels) if estimate else kernels.silhouette(x, labels)
        return pd.DataFrame({"crsrd_id": [pdf["crsrd_id"].iloc[0]],
                             "day_type": [pdf["day_type"].iloc[0]], "n": [len(pdf)],
                             "labels": [len(np.unique(labels))], "score": [s]})

    name = "score_est" if estimate else "score"
    cols = labelled_vectors.select(*GROUP, *SLOT_ORDER, "label", "features")
    out = cols.groupBy(*GROUP).applyInPandas(
        score, "crsrd_id long, day_type int, n long, labels int, score double")
    return out.withColumnRenamed("score", name)


def k_search(vectors: DataFrame, max_k: int = 4, seed: int = 10) -> DataFrame:
    """Silhouette of k-means at each k = 2 .. max_k - 1 per intersection and day type."""
    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLOT_ORDER, kind="stable").reset_index(drop=True)
        x = _matrix(pdf)
        distinct = len(np.unique(x, axis=0)) if len(x) else 0
        rows = []
        for k in range(2, max_k):
            if k > distinct:
                break
            labels, _ = kernels.kmeans(x, k, seed=seed)
            rows.append((k, kernels.silhouette(x, labels)))
        scored = [r for r in rows if r[1] is not None]
        best_k = max(scored, key=lambda r: (round(r[1], 12), -r[0]))[0] if scored else None
        return pd.DataFrame({
            "crsrd_id": [pdf["crsrd_id"].iloc[0]] * len(rows),
            "day_type": [pdf["day_type"].iloc[0]] * len(rows),
            "k": [r[0] for r in rows], "score": [r[1] for r in rows],
            "best": [r[0] == best_k for r in rows]})

    cols = vectors.select(*GROUP, *SLOT_ORDER, "features")
    return cols.groupBy(*GROUP).applyInPandas(
        search, "crsrd_id long, day_type int, k int, score double, best boolean")


def plan_intervals(plan: DataFrame) -> DataFrame:
    """Collapse a half-hour plan table into runs of consecutive half-hours sharing a plan.

    A missing half-hour or a change of plan starts a new run; runs do not wrap
    past midnight. end_hhmm is the half-hour after the run (2400 at midnight).
    """
    w = Window.partitionBy(*GROUP).orderBy("mod")
    t = plan.withColumn("mod", minute_of_day("hour", "minute"))
    starts = ((F.lag("mod").over(w) != F.col("mod") - 30)
              | (F.lag("tod").over(w) != F.col("tod"))
              | F.lag("mod").over(w).isNull())
    runs = t.withColumn("run", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*GROUP, "run")
            .agg(F.min("mod").alias("first"), F.max("mod").alias("last"),
                 F.first("tod").alias("tod"), F.count(F.lit(1)).alias("slots"))
            .select(*GROUP, hhmm("first").alias("start_hhmm"),
                    hhmm(F.col("last") + 30).alias("end_hhmm"), "tod",
                    F.col("slots").cast("int").alias("slots")))


def profile_wide(profile: DataFrame) -> DataFrame:
    """The plan profile as a wide table: a row per plan, a column per camera movement rate.

    ``rate_1`` .. ``rate_n`` follow ``rates``, which names them (``<cctv>_GO_RATE``,
    ``<cctv>_LEFT_RATE``); intersections with fewer have nulls at the end.
    """
    named = materialize(profile.withColumn("name", F.concat_ws("_", "cctv_id", "movement", F.lit("RATE"))))
    names = named.groupBy("crsrd_id").agg(F.array_sort(F.collect_set("name")).alias("rates"))
    width = names.agg(F.max(F.size("rates"))).first()[0] or 0
    plans = named.groupBy("crsrd_id", "day_type", "tod").agg(
        F.first("total_trf").alias("total_trf"), F.map_from_entries(F.collect_list(F.struct("name", "rate"))).alias("by_name"))
    return plans.join(names, "crsrd_id").select(
        "crsrd_id", "day_type", "tod", "total_trf", "rates",
        *[F.try_element_at("by_name", F.get("rates", F.lit(i))).alias(f"rate_{i + 1}") for i in range(width)])
