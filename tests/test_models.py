"""Model reports: planted plans are recovered, and every report keeps its laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.plans import group, intersection
from roadlens.sources.schemas import CCTV_LOG, COUNT_COLUMNS, CRSRD_SA, TRAFFIC_INPUT
from tests.conftest import data_dir

# Made-up network for the planted-plan tests: 14 gap-free days; hours 0-5,
# 6-15 and 16-23 each carry their own constant movement mix, busier each band.
BANDS = [(range(0, 6), (8, 1, 1, 2)), (range(6, 16), (3, 9, 6, 1)), (range(16, 24), (20, 5, 4, 30))]
START = dt.datetime(2025, 3, 3)


def _band(hour):
    return next(i for i, (hours, _) in enumerate(BANDS) if hour in hours)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("planted"))
    log, counts = [], []
    for day in range(14):
        for half in range(48):
            ts = START + dt.timedelta(days=day, minutes=30 * half)
            mix = BANDS[_band(ts.hour)][1]
            for cam, (go, left) in (("SC0000001", mix[:2]), ("SC0000002", mix[2:])):
                cells = {c: 0 for c in COUNT_COLUMNS}
                cells["go_car"], cells["left_car"] = go, left
                log.append((ts, cam, *[cells[c] for c in COUNT_COLUMNS], ts))
            if half % 2 == 0:
                for d, v in zip("ENSW", mix):
                    counts.append((ts.strftime("%Y-%m-%d %H:%M:%S"), 1000000001, d, v))
    spark.createDataFrame(log, CCTV_LOG).write.parquet(f"{base}/cctv_log.parquet")
    spark.createDataFrame([("SC0000001", 1000000001), ("SC0000002", 1000000001)],
                          "cctv_id string, crsrd_id long").write.parquet(
        f"{base}/cctv_master.parquet")
    spark.createDataFrame(counts, TRAFFIC_INPUT).write.parquet(f"{base}/traffic_input.parquet")
    spark.createDataFrame([(1000000001, "made-up crossing", 7)], CRSRD_SA).write.parquet(
        f"{base}/crsrd_sa.parquet")
    return base


def test_intersection_plan_recovers_planted_bands(spark, planted):
    plan = intersection.intersection_tod_plan(spark, planted, k=3).toPandas()
    assert len(plan) == 3 * 48  # weekdays, Saturdays and Sundays, 48 half-hours each
    for r in plan.itertuples():
        assert r.tod == _band(r.hour)


def test_group_plan_recovers_planted_bands(spark, planted):
    plan = group.group_tod_plan(spark, planted).toPandas()
    assert len(plan) == 72
    for r in plan.itertuples():
        assert r.tod_plan == _band(r.hour)
    choice = group.group_tod_choice(spark, planted).first()
    assert choice.k == 3


def test_plan_parameters_are_checked(spark, planted):
    with pytest.raises(ValueError):
        intersection.intersection_tod_plan(spark, planted, k=1)
    with pytest.raises(ValueError):
        group.group_tod_plan(spark, planted, max_tod=3)


def test_intersection_labels_form_a_fixed_point(spark):
    base = data_dir("sf0.01")
    vec = intersection.intersection_feature_vectors(spark, base)
    lab = intersection.intersection_kmeans_labels(spark, base, k=4)
    joined = vec.join(lab, ["crsrd_id", "day_type", "date", "hour", "minute"]).toPandas()
    for _, g in joined.groupby(["crsrd_id", "day_type"]):
        x = np.vstack(g.features.to_numpy())
        labels = g.label.to_numpy()
        distinct = len(np.unique(x, axis=0))
        assert sorted(set(labels)) == list(range(min(4, distinct)))
        centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
        d = np.array([[np.sum((row - centres[c]) ** 2) for c in sorted(centres)] for row in x])
        assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9)
        means = [g.total_trf[labels == c].mean() for c in sorted(centres)]
        assert means == sorted(means)


def test_tod_plan_labels_are_in_range(spark):
    plan = intersection.intersection_tod_plan(spark, data_dir("odd")).toPandas()
    assert len(plan) > 0 and plan.tod.between(0, 3).all()
    assert not plan.duplicated(["crsrd_id", "day_type", "hour", "minute"]).any()


def test_profile_rates_share_one_denominator(spark):
    prof = intersection.intersection_tod_profile(spark, data_dir("sf0.01")).toPandas()
    sums = prof.groupby(["crsrd_id", "day_type", "tod"]).rate.sum()
    movements = prof.groupby(["crsrd_id", "day_type", "tod"]).size()
    assert ((sums - 1).abs() <= 0.005 * movements + 1e-9).all()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_group_model_laws(spark, dataset):
    base = data_dir(dataset)
    plan = group.group_tod_plan(spark, base).toPandas()
    assert (plan.groupby("sa").size() == 72).all()
    var = group.group_pca_variance(spark, base).toPandas()
    for _, g in var.groupby("sa"):
        g = g.sort_values("component")
        assert g.cumulative.iloc[-1] > 0.9 and (len(g) == 1 or g.cumulative.iloc[-2] <= 0.9)
        assert (np.diff(g.ratio.to_numpy()) <= 1e-12).all()
    choice = group.group_tod_choice(spark, base).toPandas().set_index("sa")
    sweep = group.cluster_sweep(spark, base).toPandas()
    for sa, c in choice.iterrows():
        assert plan[plan.sa == sa].tod_plan.nunique() == c.k
        others = sweep[sweep.sa == sa].score.dropna()
        if c.score is not None and not np.isnan(c.score):
            assert (others <= c.score + 1e-12).all()
    ward = group.ward_auto_plan(spark, base).toPandas()
    assert (ward.groupby("sa").size() == 72).all()
    quality = group.group_plan_quality(spark, base).toPandas()
    for r in quality.itertuples():
        want = ("strong" if r.score > 0.7 else "reasonable" if r.score > 0.5
                else "weak" if r.score > 0.25 else "none")
        assert r.band == want


def test_group_labels_fixed_point_and_ward_cut(spark):
    base = data_dir("sf0.1")
    scores = group.group_pca_scores(spark, base)
    km = group.group_kmeans_labels(spark, base, k=4).join(scores, ["sa", "day_type", "hour"])
    for _, g in km.toPandas().groupby("sa"):
        x = np.vstack([np.asarray(s, dtype=float) for s in g.scores]) if len(g.scores.iloc[0]) \
            else np.zeros((len(g), 1))
        labels = g.label.to_numpy()
        centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
        d = np.array([[np.sum((row - centres[c]) ** 2) for c in sorted(centres)] for row in x])
        assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9)
    ward = group.group_ward_labels(spark, base).toPandas()
    assert (ward.groupby("sa").label.nunique() <= 4).all()
    sil = group.group_silhouette(spark, base).toPandas()
    assert sil.score.between(-1, 1).all()


def test_k_search_marks_one_best(spark):
    ks = intersection.intersection_k_search(spark, data_dir("sf0.01")).toPandas()
    best = ks[ks.best]
    assert (best.groupby(["crsrd_id", "day_type"]).size() == 1).all()
    for key, g in ks.groupby(["crsrd_id", "day_type"]):
        top = g.score.max()
        assert g[g.best].k.iloc[0] == g[g.score >= top - 1e-12].k.min()


def test_approx_silhouette_is_exact_in_small_groups(spark):
    base = data_dir("sf0.01")
    exact = intersection.intersection_silhouette(spark, base).toPandas()
    est = intersection.approx_intersection_silhouette(spark, base).toPandas()
    m = exact.merge(est, on=["crsrd_id", "day_type", "n", "labels"])
    assert len(m) == len(exact)
    assert ((m.score - m.score_est).abs() < 0.02).all()


def test_intersection_plan_quality_bands(spark):
    q = intersection.intersection_plan_quality(spark, data_dir("sf0.01")).toPandas()
    assert len(q) > 0 and q.score.between(-1, 1).all()
    for r in q.itertuples():
        want = ("strong" if r.score > 0.7 else "reasonable" if r.score > 0.5
                else "weak" if r.score > 0.25 else "none")
        assert r.band == want


def test_plan_stability_matches_the_vote(spark):
    base = data_dir("sf0.01")
    st = intersection.intersection_plan_stability(spark, base).toPandas()
    plan = intersection.intersection_tod_plan(spark, base).toPandas()
    keys = ["crsrd_id", "day_type", "hour", "minute"]
    merged = st.merge(plan, on=keys, suffixes=("", "_plan"))
    assert len(merged) == len(plan) == len(st)
    assert (merged.tod == merged.tod_plan).all()
    assert ((merged.stability > 0) & (merged.stability <= 1)).all()
    assert (merged.votes <= merged.dates).all()


def test_group_plan_transitions_follow_the_plan(spark):
    base = data_dir("sf0.1")
    plan = group.group_tod_plan(spark, base).toPandas()
    moves = group.group_plan_transitions(spark, base).toPandas()
    expected = 0
    for _, g in plan.groupby(["sa", "day_type"]):
        seq = g.sort_values("hour").tod_plan.tolist()
        expected += sum(a != b for a, b in zip(seq, seq[1:]))
    assert len(moves) == expected
    assert (moves.from_plan != moves.to_plan).all() and (moves.hour > 0).all()
