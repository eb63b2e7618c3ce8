"""Grouped model fits on the 72 calendar slots of each intersection group.

Each group is one ``applyInPandas`` task holding exactly 72 slot vectors, so
every fit (PCA, k-means, Ward, silhouette, the candidate sweep) is bounded no
matter how much raw data the group's intersections produced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators import kernels

SLOT = ["day_type", "hour"]
METHODS = ("kmeans", "ward")  # tie-break order: k-means wins an exact tie
KMEANS_SEED = 23


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(SLOT, kind="stable").reset_index(drop=True)


def _matrix(pdf: pd.DataFrame, column: str) -> np.ndarray:
    rows = [np.asarray(v, dtype=float) for v in pdf[column]]
    width = len(rows[0]) if rows else 0
    return np.vstack(rows) if width else np.zeros((len(rows), 0))


def pca_scores(slots: DataFrame, variance: float = 0.9) -> DataFrame:
    """Principal-component scores of each group's slot vectors (centred, not scaled)."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        scores, _ = kernels.pca(_matrix(pdf, "features"), variance)
        return pdf[["sa", *SLOT, "slot_total"]].assign(scores=list(scores))

    return (slots.select("sa", *SLOT, "slot_total", "features").groupBy("sa")
            .applyInPandas(fit, "sa long, day_type int, hour int, slot_total double, "
                                "scores array<double>"))


def pca_variance(slots: DataFrame, variance: float = 0.9) -> DataFrame:
    """Variance share of each kept component per group and the running total."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        _, ratio = kernels.pca(_matrix(_sorted(pdf), "features"), variance)
        return pd.DataFrame({"sa": pdf["sa"].iloc[0], "component": np.arange(1, len(ratio) + 1),
                             "ratio": ratio, "cumulative": np.cumsum(ratio)})

    return (slots.select("sa", *SLOT, "features").groupBy("sa")
            .applyInPandas(fit, "sa long, component int, ratio double, cumulative double"))


def _fit(method: str, x: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    if method == "kmeans":
        return kernels.kmeans(x, k, seed=KMEANS_SEED)
    labels = kernels.ward(x, k)
    centres = np.array([x[labels == c].mean(axis=0) for c in np.unique(labels)])
    return labels, float(((x - centres[labels]) ** 2).sum())


def _scores_of(pdf: pd.DataFrame, variance: float) -> np.ndarray:
    """The group's component scores, computed inside its own task (72 rows)."""
    return kernels.pca(_matrix(pdf, "features"), variance)[0]


def cluster_labels(slots: DataFrame, method: str, k: int = 4,
                   variance: float = 0.9) -> DataFrame:
    """Labels of one method at ``k`` plans per group on its component scores.

    Clusters are numbered by ascending mean slot_total, ties by earliest slot.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        labels, wcss = _fit(method, _scores_of(pdf, variance), k)
        labels = kernels.order_clusters(labels, pdf["slot_total"].to_numpy())
        return pdf[["sa", *SLOT]].assign(label=labels.astype("int32"), wcss=wcss)

    return (slots.select("sa", *SLOT, "slot_total", "features").groupBy("sa")
            .applyInPandas(fit, "sa long, day_type int, hour int, label int, wcss double"))


def ranked_labels(scores: DataFrame, n_labels: int = 4) -> DataFrame:
    """Deterministic stand-in labels: quantile bands of slot_total (ties by day type, hour)."""
    w = Window.partitionBy("sa").orderBy("slot_total", *SLOT)
    n = F.count(F.lit(1)).over(Window.partitionBy("sa"))
    return scores.withColumn(
        "label", F.floor(F.lit(n_labels) * (F.row_number().over(w) - 1) / n).cast("int"))


def silhouette_by_group(labelled: DataFrame, variance: float = 0.9) -> DataFrame:
    """Silhouette of each group's labelling on its component scores."""
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        labels = pdf["label"].to_numpy()
        s = kernels.silhouette(_scores_of(pdf, variance), labels)
        return pd.DataFrame({"sa": [pdf["sa"].iloc[0]], "labels": [len(np.unique(labels))],
                             "score": [s]})

    return (labelled.select("sa", *SLOT, "features", "label").groupBy("sa")
            .applyInPandas(score, "sa long, labels int, score double"))


def _candidates(x: np.ndarray, max_tod: int, methods) -> list[tuple[str, int, np.ndarray, float]]:
    distinct = len(np.unique(x, axis=0)) if len(x) else 0
    ks = [k for k in range(3, max_tod) if k <= distinct]
    # One Ward merge sequence serves every cut.
    ward_cuts = kernels.ward_levels(x, ks) if "ward" in methods and ks else {}
    out = []
    for k in ks:
        for method in methods:
            labels = ward_cuts[k] if method == "ward" else _fit(method, x, k)[0]
            out.append((method, k, labels, kernels.silhouette(x, labels)))
    return out


def _winner(cands):
    """Highest score (to 12 decimals); ties to lower k, then k-means."""
    scored = [c for c in cands if c[3] is not None]
    if not scored:
        return None
    return min(scored, key=lambda c: (-round(c[3], 12), c[1], METHODS.index(c[0])))


def sweep(slots: DataFrame, max_tod: int = 10, methods=METHODS,
          variance: float = 0.9) -> DataFrame:
    """Silhouette of every candidate (method, k = 3 .. max_tod - 1) per group."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cands = _candidates(_scores_of(_sorted(pdf), variance), max_tod, methods)
        return pd.DataFrame({"sa": [pdf["sa"].iloc[0]] * len(cands),
                             "method": [c[0] for c in cands], "k": [c[1] for c in cands],
                             "score": [c[3] for c in cands]})

    return (slots.select("sa", *SLOT, "features").groupBy("sa")
            .applyInPandas(run, "sa long, method string, k int, score double"))


def plan_groups(slots: DataFrame, max_tod: int = 10, variance: float = 0.9,
                methods=METHODS) -> DataFrame:
    """Label each group's slots with the best-scoring candidate clustering.

    PCA, the candidate sweep and the choice run in one grouped fit per group.
    The winner has the highest silhouette; ties go to lower k, then k-means. A
    group with no scored candidate keeps one plan (k = 1) and a null score.
    Plans are numbered 0.. by ascending mean slot_total, ties by earliest slot.
    """
    if max_tod < 4:
        raise ValueError("max_tod must be at least 4, so that k = 3 is a candidate")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        return _choose(pdf, _scores_of(pdf, variance), max_tod, methods)

    return (slots.select("sa", *SLOT, "slot_total", "features").groupBy("sa")
            .applyInPandas(run, PLAN_SCHEMA))


PLAN_SCHEMA = ("sa long, day_type int, hour int, tod_plan int, method string, k int, "
               "score double")


def _choose(pdf: pd.DataFrame, x: np.ndarray, max_tod: int, methods) -> pd.DataFrame:
    best = _winner(_candidates(x, max_tod, methods))
    if best is None:
        method, k, labels, score = methods[0], 1, np.zeros(len(pdf), dtype=int), None
    else:
        method, k, labels, score = best
    labels = kernels.order_clusters(labels, pdf["slot_total"].to_numpy())
    return pdf[["sa", *SLOT]].assign(tod_plan=labels.astype("int32"), method=method,
                                     k=k, score=score)
