"""Correlation, covariance, variance and the eigen-spectrum of the standardised data.

All pairwise statistics come from one aggregate of plain sums over mean-shifted values
(pairwise-complete rows via presence masks), so a d-column matrix costs two scans of the
d columns and only the d x d results reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import as_double, zero_filled


def _pairs(cols):
    return [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]


def _clamp_unit(r):
    if r is None:
        return None
    return max(-1.0, min(1.0, r))

#: Share of a sum of squares that counts as rounding.
ROUNDING = 1e-12


def column_centres(df: DataFrame, cols, zero_fill: bool = False) -> dict:
    """Mean of each column (nulls skipped, or counted as 0 with ``zero_fill``), 0 for an
    all-null column. One cheap aggregate; it only serves as the shift that keeps the
    co-moment sums below free of cancellation."""
    v = {c: (zero_filled(df, c) if zero_fill else as_double(df, c)) for c in cols}
    row = df.agg(*[F.avg(v[c]).alias(f"c{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: float(row[f"c{i}"] or 0.0) for i, c in enumerate(cols)}


@dataclass(frozen=True)
class CoMoments:
    """Sums from which all pairwise statistics of some columns follow, nulls skipped or as 0.

    With ``y`` the values less their column's ``centre`` (0 where null) and ``m`` 1 where a value
    is present, for columns a and b: ``n = sum(m_a m_b)``, ``s = sum(y_a m_b)``,
    ``q = sum(y_a^2 m_b)`` and ``p = sum(y_a y_b)``.
    """

    columns: list[str]
    rows: int
    centre: np.ndarray
    n: np.ndarray
    s: np.ndarray
    q: np.ndarray
    p: np.ndarray

    @classmethod
    def of_products(cls, cols, centre: dict, sums: np.ndarray) -> CoMoments:
        """From the matrix that ``product_sums`` gives; nulls count as 0 throughout."""
        d, rows = len(cols), sums[-1, -1]
        in_rows = lambda values: np.repeat(values[:, None], d, axis=1)
        return cls(list(cols), int(rows), np.array([centre[c] for c in cols]), np.full((d, d), rows),
                   in_rows(sums[:d, -1]), in_rows(np.diag(sums)[:d]), sums[:d, :d])

    def pairwise(self) -> dict:
        """For every unordered pair (diagonal included), over rows where both are non-null:
        count ``n``, the centred sums ``sxx``, ``syy``, ``sxy`` and the sample covariance.
        Keys are ``(a, b)`` with a before b in column order."""
        return {(self.columns[i], self.columns[j]): _centred(
            self.n[i, j], self.s[i, j], self.s[j, i], self.q[i, j], self.q[j, i], self.p[i, j], i == j)
            for i, j in _pairs(self.columns)}

    def zero_filled(self) -> tuple[dict, dict]:
        """The means, and what ``pairwise`` gives, with nulls counted as 0."""
        present = np.diag(self.n)
        absent = self.rows - present
        shift = np.diag(self.s) - self.centre * absent
        squares = np.diag(self.q) + self.centre ** 2 * absent
        only_a = np.diag(self.s)[:, None] - self.s  # sums of y_a where b is absent
        neither = self.rows - present[:, None] - present[None, :] + self.n
        products = (self.p - only_a * self.centre - (only_a * self.centre).T
                    + np.outer(self.centre, self.centre) * neither)
        means = {c: float(m) for c, m in zip(self.columns, self.centre + shift / max(1, self.rows))}
        return means, {(self.columns[i], self.columns[j]): _centred(
            self.rows, shift[i], shift[j], squares[i], squares[j], products[i, j], i == j)
            for i, j in _pairs(self.columns)}


def _centred(n: float, sa: float, sb: float, qa: float, qb: float, p: float, same: bool) -> dict:
    n = float(n)
    if n == 0:
        return {"n": 0, "sxx": None, "syy": None, "sxy": None, "cov": None}
    # what rounding leaves of a column that is constant on the shared rows is no variance
    sxx, syy = (float(v) if v > ROUNDING * q else 0.0
                for v, q in ((qa - sa * sa / n, qa), (qb - sb * sb / n, qb)))
    sxy = sxx if same else float(p - sa * sb / n)
    return {"n": int(n), "sxx": sxx, "syy": syy, "sxy": sxy, "cov": sxy / (n - 1) if n > 1 else None}


def _added_up(df: DataFrame, size: int, of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the ``size`` numbers that ``of`` finds for each batch; a task passes on one such sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += of(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(sums)], names=["cell", "value"])

    out = np.zeros(size)
    for cell, value in df.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out


def co_moments(df: DataFrame, cols, zero_fill: bool = False, centre: dict | None = None) -> CoMoments:
    """Two passes: the first finds each column's mean, the second the sums. Tasks multiply whole
    batches and pass on one small matrix, and the d x d result is all that reaches the driver."""
    cols = list(cols)
    centre = centre or column_centres(df, cols, zero_fill)
    d = len(cols)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]).reshape(d, batch.num_rows)
        known = ~np.isnan(y)  # nulls arrive as NaN
        y, known = np.where(known, y, 0.0), known.astype("float64")
        return np.append(np.vstack([y, y * y, known]) @ np.vstack([y, known]).T, batch.num_rows)

    x = [(zero_filled(df, c) if zero_fill else as_double(df, c)) - F.lit(centre[c]) for c in cols]
    found = _added_up(df.select(F.lit(1).alias("one"), *[v.alias(f"x{i}") for i, v in enumerate(x)]),
                      6 * d * d + 1, products)
    of = found[:-1].reshape(3, d, 2, d)
    return CoMoments(cols, int(found[-1]), np.array([centre[c] for c in cols]),
                     of[2, :, 1], of[0, :, 1], of[1, :, 1], of[0, :, 0])


def product_sums(df: DataFrame, cols, centre: dict, group: Column, groups: int) -> np.ndarray:
    """Per group the summed products of all pairs of columns, a last one of ones included.

    Nulls count as 0 and each column is taken less its ``centre``. Tasks multiply whole batches
    and pass on one small matrix per group, so many columns cost little more than few.
    """
    cols = list(cols)
    size = len(cols) + 1

    def products(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((groups, size, size))
        x = np.column_stack([*(c.to_numpy() for c in batch.columns[1:]), np.ones(batch.num_rows)])
        own = batch.column(0).to_numpy()
        for g in np.unique(own):
            sums[g] += x[own == g].T @ x[own == g]
        return sums.ravel()

    values = df.select(group.cast("int").alias("g"), *[
        (zero_filled(df, c) - F.lit(centre[c])).alias(f"x{i}") for i, c in enumerate(cols)])
    return _added_up(values, groups * size * size, products).reshape(groups, size, size)


def pairwise_moments(df: DataFrame, cols, zero_fill: bool = False, centre: dict | None = None) -> dict:
    """``CoMoments.pairwise`` of the columns, with nulls skipped or counted as 0."""
    return co_moments(df, cols, zero_fill, centre).pairwise()


def pearson_from(m: dict):
    if m["n"] is None or m["n"] < 2 or not m["sxx"] or not m["syy"]:
        return None
    if m["sxx"] <= 0 or m["syy"] <= 0:
        return None
    return _clamp_unit(float(m["sxy"] / np.sqrt(m["sxx"] * m["syy"])))


def correlation_values(df: DataFrame, cols, moments: dict | None = None) -> dict:
    """``{(a, b): r}`` for every ordered pair: Pearson r over pairwise-complete rows;
    None with fewer than 2 rows or a zero variance."""
    mom = moments or pairwise_moments(df, list(cols))
    out = {}
    for (a, b), m in mom.items():
        r = pearson_from(m)
        if a == b and r is not None:
            r = 1.0
        out[(a, b)] = r
        out[(b, a)] = r
    return out


def _matrix_frame(spark: SparkSession, cols, values: dict, name: str) -> DataFrame:
    rows = [(a, b, values[(a, b)]) for a in cols for b in cols]
    return spark.createDataFrame(rows, f"col_a string, col_b string, {name} double")


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Long (col_a, col_b, r) table over all ordered pairs."""
    cols = list(cols)
    return _matrix_frame(df.sparkSession, cols, correlation_values(df, cols), "r")


def correlation_pairs(df: DataFrame, cols, high: float = 0.9, moderate: float = 0.5,
                      values: dict | None = None) -> DataFrame:
    """Upper-triangle pairs with ``|r| > high`` ('high') or ``moderate <= |r| <= high``."""
    cols = list(cols)
    values = values or correlation_values(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            r = values[(a, b)]
            if r is None:
                continue
            if abs(r) > high:
                rows.append((a, b, r, "high"))
            elif abs(r) >= moderate:
                rows.append((a, b, r, "moderate"))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double, strength string")


def correlation_blocks(df: DataFrame, groups: dict, values: dict | None = None) -> DataFrame:
    """Sub-matrices of the correlation matrix for each named group with two or more
    columns present."""
    have = set(df.columns)
    present = {g: [c for c in cs if c in have] for g, cs in groups.items()}
    present = {g: cs for g, cs in present.items() if len(cs) >= 2}
    allcols = [c for c in df.columns if any(c in cs for cs in present.values())]
    values = values or (correlation_values(df, allcols) if allcols else {})
    rows = [(g, a, b, values[(a, b)]) for g, cs in present.items() for a in cs for b in cs]
    return df.sparkSession.createDataFrame(
        rows, "group_name string, col_a string, col_b string, r double")


def significant_correlations(df: DataFrame, cols, threshold: float = 0.3, always=(),
                             values: dict | None = None) -> DataFrame:
    """Diagonal cells (r = 1), cells with ``|r| >= threshold`` and pairs inside ``always``;
    null r is dropped."""
    cols = list(cols)
    values = values or correlation_values(df, cols)
    keep_pairs = set(always)
    rows = []
    for a in cols:
        for b in cols:
            r = values[(a, b)]
            if a == b:
                rows.append((a, b, 1.0))
            elif r is not None and (abs(r) >= threshold or (a in keep_pairs and b in keep_pairs)):
                rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def covariance_values(df: DataFrame, cols, moments: dict | None = None) -> dict:
    cols = list(cols)
    mom = moments or pairwise_moments(df, cols)
    out = {}
    for (a, b), m in mom.items():
        out[(a, b)] = m["cov"]
        out[(b, a)] = m["cov"]
    return out


def covariance_matrix(df: DataFrame, cols) -> DataFrame:
    """Sample covariance over pairwise-complete rows, as a long table."""
    cols = list(cols)
    return _matrix_frame(df.sparkSession, cols, covariance_values(df, cols), "cov")


def covariance_pairs(df: DataFrame, cols, threshold: float = 0.95, moments: dict | None = None) -> DataFrame:
    """Pairs whose covariance of z-scores (each column scaled by its own population
    deviation over its non-null values) exceeds ``threshold`` in absolute value."""
    cols = list(cols)
    mom = moments or pairwise_moments(df, cols)
    sd = {c: (float(np.sqrt(mom[(c, c)]["sxx"] / mom[(c, c)]["n"])) if mom[(c, c)]["n"] else None)
          for c in cols}
    rows = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            m = mom[(a, b)]
            cov = m["cov"]
            if cov is None:
                continue
            sa, sb = sd[a], sd[b]
            scov = 0.0 if not sa or not sb else cov / (sa * sb)
            if abs(scov) > threshold:
                rows.append((a, b, scov))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, scov double")


def variance_ranking(df: DataFrame, cols) -> DataFrame:
    """Sample variances, largest first, ties by column name, nulls last."""
    cols = list(cols)
    row = df.agg(*[F.var_samp(as_double(df, c)).alias(c) for c in cols]).collect()[0]
    ordered = sorted(cols, key=lambda c: (row[c] is None, -(row[c] or 0.0), c))
    rows = [(c, row[c], i + 1) for i, c in enumerate(ordered)]
    return df.sparkSession.createDataFrame(rows, "column_name string, variance double, variance_rank int")


def redundant_features(df: DataFrame, cols, high: float = 0.9, moments: dict | None = None) -> DataFrame:
    """From each pair with ``|r| > high``, the member with the lower sample variance (the
    later column on a tie), with how many pairs named it. Advisory only."""
    cols = list(cols)
    mom = moments or pairwise_moments(df, cols)
    values = {}
    for (a, b), m in mom.items():
        values[(a, b)] = pearson_from(m)
    var = {c: mom[(c, c)]["cov"] for c in cols}
    named: dict = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            r = values[(a, b)]
            if r is None or abs(r) <= high:
                continue
            va, vb = var[a], var[b]
            loser = a if (va is not None and vb is not None and va < vb) else b
            named[loser] = named.get(loser, 0) + 1
    rows = [(c, named[c]) for c in cols if c in named]
    return df.sparkSession.createDataFrame(rows, "column_name string, times_named bigint")


# ---------------------------------------------------------------- standardised spectrum

def standardized_covariance(df: DataFrame, cols, moments: CoMoments | None = None
                            ) -> tuple[np.ndarray, int, dict]:
    """Sample covariance of the z-scored, zero-filled columns (constant columns give 0).
    Returns (d x d matrix, n, {col: (mean, pop std)})."""
    cols = list(cols)
    centre, mom = (moments or co_moments(df, cols)).zero_filled()
    d = len(cols)
    n = mom[(cols[0], cols[0])]["n"] if cols else 0
    stats = {}
    for c in cols:
        sxx = mom[(c, c)]["sxx"]
        stats[c] = (centre[c], float(np.sqrt(sxx / n)) if n and sxx is not None else None)
    mat = np.zeros((d, d))
    for i, j in _pairs(cols):
        si, sj = stats[cols[i]][1], stats[cols[j]][1]
        cov = mom[(cols[i], cols[j])]["cov"]
        val = 0.0 if (cov is None or not si or not sj or si < 1e-12 * max(1.0, abs(stats[cols[i]][0]))
                      or sj < 1e-12 * max(1.0, abs(stats[cols[j]][0]))) else cov / (si * sj)
        mat[i, j] = mat[j, i] = val
    return mat, n, stats


def eigen_decomposition(mat: np.ndarray):
    """Eigenvalues (descending, tiny negatives set to 0) and unit eigenvectors as rows,
    each signed so its largest absolute entry is positive (first on ties)."""
    vals, vecs = np.linalg.eigh(mat)
    order = np.argsort(-vals, kind="stable")
    vals = vals[order]
    vecs = vecs[:, order].T.copy()
    scale = max(1.0, float(np.abs(vals).max()) if len(vals) else 1.0)
    vals = np.where(vals < 1e-12 * scale, 0.0, vals)
    for k in range(vecs.shape[0]):
        idx = int(np.argmax(np.abs(vecs[k]) - 1e-12 * np.arange(vecs.shape[1])))
        if vecs[k, idx] < 0:
            vecs[k] = -vecs[k]
    return vals, vecs


def eigen_spectrum_rows(vals, vecs):
    total = float(vals.sum())
    cum = 0.0
    rows = []
    for k, (lam, vec) in enumerate(zip(vals, vecs)):
        ratio = float(lam) / total if total > 0 else 0.0
        cum += ratio
        rows.append((k + 1, float(lam), ratio, cum, [float(x) for x in vec]))
    return rows


def eigen_spectrum(df: DataFrame, cols) -> DataFrame:
    """Descending eigenvalues and eigenvectors of the standardised covariance, with
    explained and cumulative ratios: the full principal-component spectrum."""
    mat, _, _ = standardized_covariance(df, cols)
    vals, vecs = eigen_decomposition(mat)
    return df.sparkSession.createDataFrame(
        eigen_spectrum_rows(vals, vecs),
        "component int, eigenvalue double, explained_ratio double, cumulative_ratio double, "
        "loadings array<double>")
