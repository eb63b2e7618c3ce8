"""Hand-worked cases for the clustering, PCA and silhouette kernels."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.operators import kernels


def test_silhouette_of_two_pairs():
    x = np.array([[0.0], [1.0], [4.0], [5.0]])
    assert abs(kernels.silhouette(x, np.array([0, 0, 1, 1])) - 0.746032) < 1e-6


def test_silhouette_singletons_and_one_label():
    x = np.array([[0.0], [1.0], [10.0]])
    # the singleton scores 0; the pair scores (b - a) / b each
    s = kernels.silhouette(x, np.array([0, 0, 1]))
    pair = ((10 - 1) / 10 + (9 - 1) / 9) / 2
    assert abs(s - 2 * pair / 3) < 1e-12
    assert kernels.silhouette(x, np.array([1, 1, 1])) is None


def test_ward_cuts():
    x = np.array([[0.0], [1.0], [4.0], [5.0], [20.0]])
    three = kernels.ward(x, 3)
    assert three[0] == three[1] and three[2] == three[3] and len(set(three)) == 3
    two = kernels.ward(x, 2)
    assert len(set(two[:4])) == 1 and two[4] != two[0]


def test_pca_component_counts():
    scores, ratio = kernels.pca(np.array([[4.0, 0], [-4, 0], [0, 1], [0, -1]]))
    assert scores.shape[1] == 1 and abs(ratio[0] - 16 / 17) < 1e-12
    scores, ratio = kernels.pca(np.array([[2.0, 0], [-2, 0], [0, 1], [0, -1]]))
    assert scores.shape[1] == 2 and abs(ratio[0] - 0.8) < 1e-12


def test_pca_without_variance_keeps_nothing():
    scores, ratio = kernels.pca(np.ones((5, 3)))
    assert scores.shape == (5, 0) and len(ratio) == 0


def test_pca_orients_axes_by_largest_coefficient():
    x = np.array([[-3.0, 0.1], [3.0, -0.1], [1.0, 0.0], [-1.0, 0.0]])
    scores, _ = kernels.pca(x)
    # the first axis is +x: the row at x = 3 scores positive
    assert scores[1, 0] > 0


def _is_fixed_point(x, labels):
    centres = {c: x[labels == c].mean(axis=0) for c in np.unique(labels)}
    for i, row in enumerate(x):
        own = np.sum((row - centres[labels[i]]) ** 2)
        if any(np.sum((row - m) ** 2) < own - 1e-9 for m in centres.values()):
            return False
    return True


def test_kmeans_recovers_planted_clusters():
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    x = np.vstack([c + rng.normal(0, 0.3, (30, 2)) for c in centres])
    labels, wcss = kernels.kmeans(x, 3)
    assert len(set(labels[:30])) == len(set(labels[30:60])) == len(set(labels[60:])) == 1
    assert len(set(labels)) == 3 and _is_fixed_point(x, labels) and wcss < 30


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_kmeans_is_a_fixed_point_with_capped_k(points, k):
    x = np.array(points, dtype=float)
    labels, _ = kernels.kmeans(x, k)
    distinct = len(np.unique(x, axis=0))
    assert len(set(labels)) == min(k, distinct)
    assert _is_fixed_point(x, labels)
    # identical vectors share a label
    for i in range(len(x)):
        for j in range(len(x)):
            if np.array_equal(x[i], x[j]):
                assert labels[i] == labels[j]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(-50, 50), min_size=3, max_size=30), st.integers(2, 4))
def test_estimate_equals_exact_below_the_threshold(values, n_labels):
    x = np.array(values).reshape(-1, 1)
    labels = np.arange(len(values)) % n_labels
    exact = kernels.silhouette(x, labels)
    assert kernels.silhouette_estimate(x, labels) == (exact if exact is None else pytest.approx(exact, abs=1e-6))


def test_sampled_estimate_is_close_on_large_input():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(m, 1.0, (1500, 3)) for m in (0, 3, 6)])
    labels = np.repeat([0, 1, 2], 1500)
    exact = kernels.silhouette(x, labels)
    est = kernels.silhouette_estimate(x, labels)
    assert abs(exact - est) < 0.01


def test_order_clusters_by_volume_then_earliest():
    labels = np.array([5, 5, 7, 7, 9])
    volume = np.array([10.0, 10.0, 1.0, 1.0, 10.0])
    assert list(kernels.order_clusters(labels, volume)) == [1, 1, 0, 0, 2]
