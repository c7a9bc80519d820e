"""Feature matrix and principal components.

The feature matrix is the numeric feature columns with nulls as 0, raw or z-scored with
the population deviation. A PCA fit is two narrow aggregates over the d feature columns
(means, then the d x d co-moment sums); the eigen-decomposition of the d x d matrix runs
on the driver, whose input does not grow with the rows. Projection is a projection:
each score is a dot-product expression over the row's own columns, so scoring every row
is a map with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col, zero_filled
from tabprep.operators.features import population_moments, zscore
from tabprep.operators.stats import CoMoments, eigen_decomposition, standardized_covariance


def feature_matrix(df: DataFrame, features, keep=(), scaled: bool = True,
                   prefix: str = "") -> DataFrame:
    """``keep`` columns unchanged, then each feature as double with nulls as 0, z-scored
    with its population mean and deviation over all rows when ``scaled`` (0 when constant).
    Feature columns are named ``prefix + name``.
    """
    features = list(features)
    filled = {c: zero_filled(df, c) for c in features}
    if not scaled:
        return df.select(*[col(c) for c in keep],
                         *[filled[c].alias(prefix + c) for c in features])
    mom = population_moments(df, filled)
    return df.select(*[col(c) for c in keep],
                     *[F.coalesce(zscore(filled[c], *mom[c]), F.lit(0.0)).alias(prefix + c)
                       for c in features])


@dataclass
class PcaModel:
    """Spectrum of the standardised, zero-filled features and what projection needs."""

    features: list
    n: int
    means: dict
    stds: dict
    eigenvalues: np.ndarray
    components: np.ndarray  # one unit eigenvector per row, by descending eigenvalue

    @property
    def explained_ratio(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    @property
    def cumulative_ratio(self) -> np.ndarray:
        return np.cumsum(self.explained_ratio)

    def components_for(self, threshold: float) -> int:
        """Smallest k whose cumulative explained ratio reaches ``threshold``."""
        cum = self.cumulative_ratio
        hit = np.nonzero(cum >= threshold - 1e-12)[0]
        return int(hit[0]) + 1 if len(hit) else len(cum)

    def mse(self, k: int) -> float:
        """Mean squared reconstruction error per cell of the standardised matrix when it
        is projected on the first k components and back."""
        d = len(self.features)
        if self.n == 0 or d == 0:
            return 0.0
        return float((self.n - 1) / (self.n * d) * self.eigenvalues[k:].sum())

    def standardized(self, df: DataFrame) -> dict:
        return {c: F.coalesce(zscore(zero_filled(df, c), self.means[c], self.stds[c]),
                              F.lit(0.0)) for c in self.features}

    def scores(self, df: DataFrame, k: int) -> list[Column]:
        """Expressions for the first k scores of each row."""
        z = self.standardized(df)
        out = []
        for j in range(k):
            terms = [z[c] * F.lit(float(w)) for c, w in zip(self.features, self.components[j])]
            out.append(reduce(lambda a, b: a + b, terms))
        return out

    def project(self, df: DataFrame, k: int, keep=(), as_array: bool = True,
                prefix: str = "PC") -> DataFrame:
        s = self.scores(df, k)
        if as_array:
            return df.select(*[col(c) for c in keep], F.array(*s).alias("pcs"))
        return df.select(*[col(c) for c in keep],
                         *[e.alias(f"{prefix}{j + 1}") for j, e in enumerate(s)])


def fit_pca(df: DataFrame, features, moments: CoMoments | None = None) -> PcaModel:
    """Components of the standardised features; ``moments`` of them spare a pass over the rows."""
    features = list(features)
    mat, n, stats = standardized_covariance(df, features, moments)
    vals, vecs = eigen_decomposition(mat)
    means = {c: stats[c][0] for c in features}
    stds = {c: stats[c][1] for c in features}
    return PcaModel(features, n, means, stds, vals, vecs)


def pca_summary(df: DataFrame, features, thresholds=(0.95, 0.90, 0.85),
                model: PcaModel | None = None) -> DataFrame:
    """Per threshold: components needed, variance kept, k / d and reconstruction error."""
    m = model or fit_pca(df, features)
    d = len(m.features)
    rows = []
    for t in thresholds:
        k = m.components_for(t)
        rows.append((float(t), k, float(m.cumulative_ratio[k - 1]) if k else 0.0,
                     k / d if d else 0.0, m.mse(k)))
    return df.sparkSession.createDataFrame(
        rows, "threshold double, components int, variance_kept double, "
              "component_ratio double, mse double")


def pca_project(df: DataFrame, features, threshold: float = 0.95, keep=(),
                model: PcaModel | None = None) -> DataFrame:
    """``keep`` columns and the array of scores on the components that reach
    ``threshold`` of the variance."""
    m = model or fit_pca(df, features)
    return m.project(df, m.components_for(threshold), keep)
