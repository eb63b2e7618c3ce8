"""NumPy kernels run inside grouped Spark tasks (``applyInPandas``).

Each call sees one key's small matrix: at most 72 calendar slots of a group, or
the dated half-hours of one intersection and day type (48 per day). Spark does
the grouping and shuffling; these helpers only fit that one matrix.
"""

from __future__ import annotations

import heapq
import itertools

import numpy as np


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Plain Euclidean distances, by differences (exact 0 for equal rows)."""
    diff = a[:, None, :] - b[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))


def kmeans(x: np.ndarray, k: int, seed: int = 10, n_init: int = 10) -> tuple[np.ndarray, float]:
    """Euclidean k-means run to a fixed point; returns (labels, wcss).

    Works on the distinct rows weighted by multiplicity, so identical vectors
    always share a label. ``k`` is capped at the number of distinct rows. Starts
    are k-means++ (seeded); the start with the lowest within-cluster sum of
    squares wins. Iteration stops only when no assignment changes, so every row
    is at least as close to its own cluster mean as to any other.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros(0, dtype=np.int64), 0.0
    uniq, inverse, weight = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    inverse = inverse.reshape(-1)
    weight = weight.astype(float)
    k = max(1, min(k, uniq.shape[0]))
    rng = np.random.default_rng(seed)
    best_labels, best_cost = None, np.inf
    for _ in range(n_init if k > 1 else 1):
        labels, cost = _lloyd(uniq, weight, _kmeans_pp(uniq, weight, k, rng))
        if cost < best_cost - 1e-12:
            best_labels, best_cost = labels, cost
    return best_labels[inverse], float(best_cost)


def _kmeans_pp(u: np.ndarray, w: np.ndarray, k: int, rng) -> np.ndarray:
    centers = [u[rng.choice(len(u), p=w / w.sum())]]
    d2 = ((u - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        p = w * d2
        idx = rng.choice(len(u), p=p / p.sum()) if p.sum() > 0 else int(np.argmax(d2))
        centers.append(u[idx])
        d2 = np.minimum(d2, ((u - u[idx]) ** 2).sum(axis=1))
    return np.array(centers)


def _lloyd(u, w, centers):
    k = centers.shape[0]
    labels = None
    seen = set()  # rounding could make equally good labellings alternate
    while True:
        d2 = ((u[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = np.argmin(d2, axis=1)
        # A cluster left empty takes the row that costs most where it is.
        for c in range(k):
            if not np.any(new == c):
                cost = d2[np.arange(len(u)), new]
                movable = np.bincount(new, minlength=k)[new] > 1
                cost = np.where(movable, cost, -1.0)
                new[int(np.argmax(cost))] = c
        if new.tobytes() in seen:
            break
        seen.add(new.tobytes())
        labels = new
        centers = np.array([np.average(u[labels == c], axis=0, weights=w[labels == c])
                            for c in range(k)])
    d2 = ((u - centers[labels]) ** 2).sum(axis=1)
    return labels, float((w * d2).sum())


def ward(x: np.ndarray, k: int) -> np.ndarray:
    """Ward agglomerative clustering cut at ``k`` clusters (no adjacency constraint).

    Repeatedly merges the pair of clusters A, B with the least
    nA * nB / (nA + nB) * |mean A - mean B|^2; exact ties go to the first pair.
    """
    if x.shape[0] == 0:
        return np.arange(0)
    k = max(1, min(k, x.shape[0]))
    return ward_levels(x, [k])[k]


def ward_levels(x: np.ndarray, ks) -> dict[int, np.ndarray]:
    """Ward labels at each cut in ``ks`` (each between 1 and the row count), one merge run."""
    n = x.shape[0]
    labels = np.arange(n)
    wanted = set(ks)
    cuts = {}
    if n in wanted:
        cuts[n] = labels.copy()
    means = x.astype(float).copy()
    sizes = np.ones(n)
    alive = np.ones(n, dtype=bool)
    for step in range(n - max(1, min(wanted))):
        idx = np.flatnonzero(alive)
        m, s = means[idx], sizes[idx]
        d2 = ((m[:, None, :] - m[None, :, :]) ** 2).sum(axis=2)
        cost = (s[:, None] * s[None, :]) / (s[:, None] + s[None, :]) * d2
        cost[np.tril_indices(len(idx))] = np.inf
        i, j = np.unravel_index(int(np.argmin(cost)), cost.shape)
        a, b = idx[i], idx[j]
        means[a] = (means[a] * sizes[a] + means[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        alive[b] = False
        labels[labels == b] = a
        if n - step - 1 in wanted:
            cuts[n - step - 1] = np.unique(labels, return_inverse=True)[1].reshape(-1)
    return cuts


def pca(x: np.ndarray, variance: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """Centre (no scaling) and keep the fewest axes explaining more than ``variance``.

    Returns (scores n x m, variance ratios of the kept axes). Each axis is
    oriented so its largest-magnitude coefficient is positive. A matrix with no
    variance keeps no axis.
    """
    if x.shape[0] == 0 or (x == x[0]).all():
        return np.zeros((x.shape[0], 0)), np.zeros(0)
    xc = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    var = s ** 2
    total = var.sum()
    ratio = var / total
    m = int(np.argmax(np.cumsum(ratio) > variance)) + 1
    axes = vt[:m]
    for j in range(m):
        if axes[j, int(np.argmax(np.abs(axes[j])))] < 0:
            axes[j] = -axes[j]
    return xc @ axes.T, ratio[:m]


def silhouette(x: np.ndarray, labels: np.ndarray, chunk: int = 256) -> float | None:
    """Mean silhouette with plain Euclidean distance; None with fewer than two labels.

    A row alone in its label scores 0, and so does a row with a = b = 0. Distances
    are computed in row chunks, so memory stays linear in the matrix size.
    """
    codes, labels = np.unique(labels, return_inverse=True)
    if len(codes) < 2:
        return None
    onehot = np.eye(len(codes))[labels]
    counts = onehot.sum(axis=0)
    total = 0.0
    for start in range(0, x.shape[0], chunk):
        part = slice(start, start + chunk)
        sums = pairwise_distances(x[part], x) @ onehot
        own = labels[part]
        rows = np.arange(sums.shape[0])
        own_n = counts[own]
        a = np.where(own_n > 1, sums[rows, own] / np.maximum(own_n - 1, 1), 0.0)
        other = sums / counts
        other[rows, own] = np.inf
        b = other.min(axis=1)
        denom = np.maximum(a, b)
        s = np.where((own_n > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1), 0.0)
        total += s.sum()
    return float(total / x.shape[0])


def _cells(x: np.ndarray, labels: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Split the rows of each label into about ``wanted`` small cells in all.

    The cell with the largest sum of squares is halved at the median of its widest
    dimension, again and again; cells of equal rows stay whole.
    """
    order = itertools.count()

    def entry(rows):
        part = x[rows]
        return -float(((part - part.mean(axis=0)) ** 2).sum()), next(order), rows

    heap = [entry(np.flatnonzero(labels == c)) for c in np.unique(labels)]
    heapq.heapify(heap)
    done = []
    while heap and len(heap) + len(done) < wanted:
        rows = heapq.heappop(heap)[2]
        part = x[rows]
        values = part[:, int(np.argmax(np.ptp(part, axis=0)))]
        if values.min() == values.max():
            done.append(rows)
            continue
        left = values < np.median(values)
        if not left.any():
            left = values == values.min()
        for half in (rows[left], rows[~left]):
            heapq.heappush(heap, entry(half))
    return done + [rows for *_, rows in heap]


def silhouette_estimate(x: np.ndarray, labels: np.ndarray) -> float | None:
    """Silhouette with distances to small cells of rows instead of single rows.

    Every row is scored and every row counts. The mean distance to a cell is taken as the
    root of the squared distance to its centre plus its variance; a row's own cell is taken
    without the row. With 4 sqrt(n) + 64 cells the work grows as n^1.5, and small inputs
    have cells of single rows, which is exact.
    """
    n = x.shape[0]
    codes, labels = np.unique(labels, return_inverse=True)
    if len(codes) < 2:
        return None
    cells = _cells(x, labels, int(4 * np.sqrt(n)) + 64)
    sizes = np.array([len(c) for c in cells], dtype=float)
    centres = np.array([x[c].mean(axis=0) for c in cells])
    spread = np.array([((x[c] - m) ** 2).sum(axis=1).mean() for c, m in zip(cells, centres)])
    label_of = np.array([labels[c[0]] for c in cells])
    cell_of = np.empty(n, dtype=np.int64)
    for i, rows in enumerate(cells):
        cell_of[rows] = i
    onehot = np.eye(len(codes))[label_of]
    counts = np.bincount(labels, minlength=len(codes)).astype(float)
    total = 0.0
    for start in range(0, n, 256):
        part = slice(start, start + 256)
        rows = np.arange(len(x[part]))
        far = pairwise_distances(x[part], centres)
        own = cell_of[part]
        m, d2 = sizes[own], far[rows, own] ** 2
        sums = np.sqrt(far ** 2 + spread) * sizes
        # without the row itself, its cell has another centre and variance
        rest = np.maximum(m - 1, 1)
        variance = np.maximum((m * spread[own] - d2 * m / rest) / rest, 0.0)
        sums[rows, own] = np.where(m > 1, rest * np.sqrt(d2 * (m / rest) ** 2 + variance), 0.0)
        sums = sums @ onehot
        mine = labels[part]
        own_n = counts[mine]
        a = sums[rows, mine] / np.maximum(own_n - 1, 1)
        other = sums / counts
        other[rows, mine] = np.inf
        b = other.min(axis=1)
        denom = np.maximum(a, b)
        total += np.where((own_n > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1), 0.0).sum()
    return float(total / n)


def order_clusters(labels: np.ndarray, volume: np.ndarray) -> np.ndarray:
    """Renumber clusters 0.. by ascending mean volume, ties by earliest row.

    Rows must already be in time order, so the earliest row is the smallest index.
    """
    codes = np.unique(labels)
    keys = []
    for c in codes:
        idx = np.flatnonzero(labels == c)
        keys.append((float(volume[idx].mean()), int(idx.min()), c))
    keys.sort()
    mapping = {c: rank for rank, (_, _, c) in enumerate(keys)}
    return np.array([mapping[c] for c in labels], dtype=np.int64)
