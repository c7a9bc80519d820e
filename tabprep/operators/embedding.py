"""Neighbour embedding (t-SNE) of every row of a large table through fixed landmarks.

Exact t-SNE couples every pair of rows, so it does not distribute. Here a bounded set of
landmark rows, drawn by a seeded hash (at most ``landmarks``, whatever the row count), is
laid out once on the driver with exact t-SNE: Gaussian affinities calibrated to the
perplexity, Student-t similarities in the low-dimensional space, early exaggeration and
momentum gradient descent (van der Maaten and Hinton, 2008). Every row is then placed by
the executors against that fixed layout, in Arrow batches of ``mapInPandas``: its
affinities to the landmarks are calibrated to the same perplexity, it starts at their
affinity-weighted mean position, and gradient steps minimise its own divergence
KL(P_row || Q_row) with the landmarks held still (the "transform" step of openTSNE,
Poličar, Stražar and Zupan, 2019). The reported divergence is that per-row KL; its mean
over rows summarises the fit.

Work per row is O(landmarks x features); only the landmark coordinates are broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col
from tabprep.operators.clustering import candidate_pool

MAX_LANDMARKS = 1000
#: Rows placed together; bounds the rows x landmarks x dims work arrays of a task.
CHUNK = 1000


def _sq_dists(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = (a * a).sum(1)[:, None] - 2.0 * a @ b.T + (b * b).sum(1)[None, :]
    return np.maximum(d, 0.0)


def calibrate(d2: np.ndarray, perplexity: float, mask: np.ndarray | None = None,
              steps: int = 60) -> np.ndarray:
    """Row-wise Gaussian conditionals over the columns of ``d2`` whose entropy matches
    log(perplexity), found by bisection on the precision. ``mask`` zeroes excluded
    columns (a point's own column)."""
    n, m = d2.shape
    usable = m - (1 if mask is not None else 0)
    target = np.log(min(perplexity, max(usable - 1, 1)))
    lo = np.full(n, 0.0)
    hi = np.full(n, np.inf)
    beta = np.ones(n)
    # shift by the smallest distance per row so exp never underflows everywhere
    base = np.where(mask, np.inf, d2) if mask is not None else d2
    shift = base.min(axis=1, keepdims=True)
    shifted = np.where(mask, 0.0, d2 - shift) if mask is not None else d2 - shift
    p = None
    for _ in range(steps):
        w = np.exp(-shifted * beta[:, None])
        if mask is not None:
            w = np.where(mask, 0.0, w)
        s = w.sum(axis=1)
        s = np.where(s > 0, s, 1.0)
        p = w / s[:, None]
        h = -(p * np.log(np.where(p > 0, p, 1.0))).sum(axis=1)
        too_flat = h > target
        lo = np.where(too_flat, beta, lo)
        hi = np.where(too_flat, hi, beta)
        beta = np.where(np.isinf(hi), beta * 2.0, (lo + hi) / 2.0)
    return p


def layout_landmarks(x: np.ndarray, dims: int, perplexity: float, seed: int = 42,
                     iterations: int = 1000) -> np.ndarray:
    """Exact t-SNE of the (bounded) landmark set."""
    m = x.shape[0]
    rng = np.random.default_rng(seed)
    if m == 0:
        return np.zeros((0, dims))
    if m == 1:
        return np.zeros((1, dims))
    cond = calibrate(_sq_dists(x, x), perplexity, mask=np.eye(m, dtype=bool))
    p = (cond + cond.T) / (2.0 * m)
    p = np.maximum(p, 1e-12)
    y = rng.normal(0.0, 1e-4, size=(m, dims))
    velocity = np.zeros_like(y)
    gains = np.ones_like(y)
    rate = max(m / 12.0, 50.0)
    for it in range(iterations):
        exaggeration = 12.0 if it < 250 else 1.0
        momentum = 0.5 if it < 250 else 0.8
        num = 1.0 / (1.0 + _sq_dists(y, y))
        np.fill_diagonal(num, 0.0)
        q = np.maximum(num / num.sum(), 1e-12)
        pq = (exaggeration * p - q) * num
        grad = 4.0 * (pq.sum(axis=1)[:, None] * y - pq @ y)
        same = np.sign(grad) == np.sign(velocity)
        gains = np.where(same, gains * 0.8, gains + 0.2).clip(0.01)
        velocity = momentum * velocity - rate * gains * grad
        y = y + velocity
        y = y - y.mean(axis=0)
    return y


def place_rows(x: np.ndarray, marks: np.ndarray, layout: np.ndarray, perplexity: float,
               steps: int = 50, rate: float = 0.5):
    """Positions and KL(P_row || Q_row) of rows ``x`` against the fixed layout.

    The gradient 4 * sum_j (p_j - q_j) (y - y_j) / (1 + |y - y_j|^2) is taken in matrix
    form, so a step costs two rows x landmarks x dims products."""
    p = calibrate(_sq_dists(x, marks), perplexity, steps=40)
    y = p @ layout
    for _ in range(steps):
        num = 1.0 / (1.0 + _sq_dists(y, layout))
        q = num / num.sum(axis=1, keepdims=True)
        w = (p - q) * num
        grad = 4.0 * (w.sum(axis=1)[:, None] * y - w @ layout)
        y = y - rate * grad
    num = 1.0 / (1.0 + _sq_dists(y, layout))
    q = np.maximum(num / num.sum(axis=1, keepdims=True), 1e-300)
    kl = np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0) / q), 0.0).sum(axis=1)
    return y, kl


def neighbour_embedding(fm: DataFrame, features, identity, configs=((2, 30.0), (2, 50.0),
                                                                    (3, 30.0), (3, 50.0)),
                        landmarks: int = MAX_LANDMARKS, seed: int = 42) -> DataFrame:
    """Rows: identity columns, dims, perplexity, the embedding array and the row's KL.

    ``fm`` holds the (scaled) feature columns and the identity columns.
    """
    features = list(features)
    identity = list(identity)
    marks = candidate_pool(fm, features, [col(c) for c in identity], landmarks, seed)
    marks = marks[:landmarks]
    layouts = [(dims, float(perp), layout_landmarks(marks, dims, perp, seed))
               for dims, perp in configs]
    spark = fm.sparkSession
    shared = spark.sparkContext.broadcast((marks, layouts))
    id_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fm.schema.fields
                         if f.name in identity)
    schema = f"{id_types}, dims int, perplexity double, embedding array<double>, kl double"

    def place(batches):
        m, lays = shared.value
        for pdf in batches:
            if pdf.empty or m.shape[0] == 0:
                continue
            for start in range(0, len(pdf), CHUNK):
                part = pdf.iloc[start:start + CHUNK]
                x = part[features].to_numpy(dtype="float64")
                for dims, perp, lay in lays:
                    y, kl = place_rows(x, m, lay, perp)
                    out = part[identity].reset_index(drop=True)
                    out["dims"] = dims
                    out["perplexity"] = perp
                    out["embedding"] = list(y)
                    out["kl"] = kl
                    yield out

    return fm.select(*[col(c) for c in identity + features]).mapInPandas(place, schema)
