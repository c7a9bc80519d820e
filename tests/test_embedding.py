"""Landmark neighbour embedding: rows that are not landmarks land beside their own cluster."""

import numpy as np

from tabprep.operators.embedding import calibrate, neighbour_embedding


def test_calibration_reaches_the_perplexity():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3))
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    p = calibrate(d2, 10.0, mask=np.eye(50, dtype=bool))
    h = -(p * np.log(np.where(p > 0, p, 1.0))).sum(axis=1)
    assert np.allclose(np.exp(h), 10.0, rtol=1e-3)
    assert np.allclose(p.sum(axis=1), 1.0)
    assert np.all(np.diag(p) == 0)


def test_held_out_rows_keep_their_cluster(spark):
    # made-up points: two well separated blobs, 300 rows each, plus exact repeats
    rng = np.random.default_rng(7)
    a = rng.normal(size=(300, 4))
    b = rng.normal(size=(300, 4)) + 8.0
    pts = np.vstack([a, b, a[:5]])
    labels = [0] * 300 + [1] * 300 + [0] * 5
    rows = [(i, labels[i], *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, blob int, f0 double, f1 double, f2 double, f3 double")
    out = neighbour_embedding(df, ["f0", "f1", "f2", "f3"], ["id"], configs=((2, 10.0),),
                              landmarks=80).toPandas()
    assert len(out) == len(rows) and out["id"].is_unique
    emb = np.vstack(out.sort_values("id")["embedding"].to_numpy())
    lab = np.array(labels)
    c0, c1 = emb[lab == 0].mean(axis=0), emb[lab == 1].mean(axis=0)
    near0 = ((emb - c0) ** 2).sum(1) < ((emb - c1) ** 2).sum(1)
    assert (near0 == (lab == 0)).mean() == 1.0
    assert np.isfinite(out["kl"]).all() and (out["kl"] >= -1e-9).all()
    # repeated rows get the same position
    assert np.allclose(emb[600:605], emb[:5])
