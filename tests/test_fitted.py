"""Saved capping and scaling: against NumPy, and untouched by the rows it is applied to."""
import numpy as np
import pytest

from tabprep.operators.fitted import FittedScaling, fit_scaling


@pytest.fixture
def fit(spark, tmp_path):
    earlier = [(float(x), x % 7, 3) for x in range(50)] + [(1000.0, None, 3)]
    fitted = fit_scaling(spark.createDataFrame(earlier, "a double, b int, c int"), ["a", "b", "c"], ["a"])
    fitted.save(spark, str(tmp_path / "fit"))
    assert FittedScaling.load(spark, str(tmp_path / "fit")) == fitted
    return fitted, earlier


def test_values_against_numpy(spark, fit):
    fitted, earlier = fit
    a = np.array([r[0] for r in earlier])
    q1, q3 = np.quantile(a, [0.25, 0.75])
    cap = lambda x: np.clip(x, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    b = np.array([r[1] or 0 for r in earlier], float)
    new = [(1, 5000.0, None, 9), (2, None, 6, 3), (3, -9999.0, 2, None)]
    got = fitted.transform(spark.createDataFrame(new, "id int, a double, b int, c int")).collect()
    for (_, x, y, _), row in zip(new, got):
        assert row.a == pytest.approx((cap(x or 0) - cap(a).mean()) / cap(a).std())
        assert row.b == pytest.approx(((y or 0) - b.mean()) / b.std())
        assert row.c == 0


def test_other_new_rows_change_nothing(spark, fit):
    rows = [(i, float(i * i), i, i) for i in range(20)]
    schema = "id int, a double, b int, c int"
    whole = {r.id: r for r in fit[0].transform(spark.createDataFrame(rows, schema)).collect()}
    changed = [r if r[0] < 5 else (r[0], 1e9, 0, 0) for r in rows[:12]]
    for row in fit[0].transform(spark.createDataFrame(changed, schema)).where("id < 5").collect():
        assert row == whole[row.id]


def test_a_fit_without_rows_scales_nothing(spark):
    none = fit_scaling(spark.createDataFrame([], "a double"), ["a"], ["a"])
    assert none.transform(spark.createDataFrame([(3.0,)], "a double")).first().a == 3.0
