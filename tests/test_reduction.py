"""Reduction jobs against brute-force NumPy and pandas versions on the smallest tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from tabprep.operators import features as FE
from tabprep.plans import reduction
from tabprep.plans.village import COUNTS, reports


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def frame(spark, folder):
    return reports(spark, folder).toPandas()


def zscored(frame):
    x = frame[COUNTS].astype("float64").fillna(0.0).to_numpy()
    sd = x.std(axis=0)
    return np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)


def test_feature_matrix_is_population_zscore(spark, folder, frame):
    got = reduction.feature_matrix(spark, folder).toPandas().sort_values("report_id", kind="stable")
    want = pd.DataFrame(zscored(frame), columns=COUNTS)
    want["report_id"] = frame["report_id"].to_numpy()
    want = want.sort_values("report_id", kind="stable")
    for c in COUNTS:
        assert np.allclose(np.sort(got[c].to_numpy()), np.sort(want[c].to_numpy()), atol=1e-9)


def test_pca_components_match_numpy_eigenvalues(spark, folder, frame):
    z = zscored(frame)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    cum = np.cumsum(vals) / vals.sum()
    rows = {r["threshold"]: r for r in reduction.pca_summary(spark, folder).collect()}
    for t in (0.95, 0.90, 0.85):
        k = int(np.nonzero(cum >= t - 1e-12)[0][0]) + 1
        assert rows[t]["components"] == k
        assert math.isclose(rows[t]["variance_kept"], cum[k - 1], rel_tol=1e-9)
    proj = reduction.pca_project(spark, folder).toPandas()
    scores = np.vstack(proj["pcs"].to_numpy())
    assert scores.shape[1] == rows[0.95]["components"]
    # scores have the component variances (up to sign the projection is unique)
    assert np.allclose(scores.var(axis=0, ddof=1), vals[:scores.shape[1]], rtol=1e-6)


def test_random_samples_have_exact_sizes_and_come_from_the_table(spark, folder, frame):
    got = reduction.sample_random(spark, folder).toPandas()
    n = len(frame)
    ids = frame["report_id"].value_counts()
    for r in (0.5, 0.7):
        part = got[got["ratio"] == r]
        assert len(part) == math.floor(n * r)
        taken = part["report_id"].value_counts()
        assert all(taken[i] <= ids[i] for i in taken.index)
    again = reduction.sample_random(spark, folder).toPandas()
    assert sorted(again["report_id"]) == sorted(got["report_id"])


def test_stratified_samples_take_their_quota_of_every_stratum(spark, folder, frame):
    cases = frame["cases"].astype("float64").fillna(0.0).to_numpy()
    edges = []
    for e in np.quantile(cases, [i / 5 for i in range(6)]):
        if not edges or e != edges[-1]:
            edges.append(float(e))
    inner = edges[1:-1]
    stratum = np.array([sum(1 for e in inner if e < v) for v in cases])
    sizes = pd.Series(stratum).value_counts()
    got = reduction.sample_stratified(spark, folder).toPandas()
    for r in (0.5, 0.7):
        part = got[got["ratio"] == r]
        counts = part["stratum"].value_counts()
        for s, size in sizes.items():
            assert counts.get(s, 0) == max(1, math.floor(size * r))


def test_uniform_bins_match_numpy(spark, folder, frame):
    got = reduction.bin_uniform(spark, folder).toPandas().sort_values("report_id", kind="stable")
    src = frame.sort_values("report_id", kind="stable")
    for c in COUNTS:
        v = src[c].astype("float64").fillna(0.0).to_numpy()
        if len(np.unique(v[~np.isnan(v)])) <= 20:
            continue
        edges = np.linspace(v.min(), v.max(), 6)[1:-1]
        want = np.searchsorted(edges, v, side="right")
        assert sorted(got[c].tolist()) == sorted(want.tolist()), c


def test_small_lookups_leave_the_table_where_it_is(spark):
    # made-up rows; without a threshold in bytes only lookups of known size are broadcast
    table = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 3.0), (None, None)], "district string, cases double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = FE.label_encode(FE.percentile_rank(FE.attach_group_stats(table, "district", "cases"), ["cases"]),
                                ["district"])
        rows = found.select("district", "district_cases_sum", "cases_percentile", "district_encoded").collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, rows), key=str) == [("a", 4.0, 100 / 3, 0), ("a", 4.0, 250 / 3, 0), ("b", 3.0, 250 / 3, 1),
                                                 (None, None, None, 2)]
    assert "SortMergeJoin" not in plan
