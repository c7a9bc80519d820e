"""True/false columns of text values, with null, case and white space apart."""
import pytest

from tabprep.operators import features as FE
from tabprep.operators import stats as S
from tabprep.session import case_sensitive_session


@pytest.fixture
def table(spark):
    rows = [(i, ["A", "a", "A ", None][i % 4], f"v{i % 10}", f"w{i % 11}", f"text {i}", None) for i in range(3000)]
    return spark.createDataFrame(rows, "id int, x string, ten string, eleven string, many string, none string")


def test_levels_of_columns_with_few_values(table):
    for frame in (table, table.repartition(7), table.orderBy("many")):
        assert FE.text_levels(frame, ["x", "ten", "eleven", "many", "none", "absent"]) == {
            "x": ["A", "A ", "a"], "ten": [f"v{i}" for i in range(10)], "none": []}
    assert FE.text_levels(table.limit(0), ["x"]) == {"x": []}
    assert FE.text_levels(table, []) == {}


def test_written_columns(spark, table, tmp_path):
    wide = case_sensitive_session(spark)
    table.select("id", "x", "eleven").write.parquet(str(tmp_path / "in"))
    FE.one_hot(wide.read.parquet(str(tmp_path / "in")), ["x", "eleven"]).write.parquet(str(tmp_path / "out"))
    got = wide.read.parquet(str(tmp_path / "out"))
    assert got.dtypes[3:] == [("x_A", "boolean"), ("x_A ", "boolean"), ("x_a", "boolean")]
    for row in got.collect():
        assert row[3:] == tuple(row.x == value for value in ("A", "A ", "a"))
    narrow = spark.read.schema("id int, x string").parquet(str(tmp_path / "out"))
    assert narrow.where("x = 'a'").count() == 750


def test_one_set_of_sums_gives_both_kinds_of_moments(spark):
    rows = [(float(i % 7), float(i * i % 11) if i % 3 else None, None if i % 5 == 0 else 100.0 + i, 4.0) for i in range(200)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = frame.columns
    means, moments = S.co_moments(frame, cols).zero_filled()
    assert means == pytest.approx(S.column_centres(frame, cols, zero_fill=True))
    wanted = S.pairwise_moments(frame, cols, zero_fill=True)
    assert moments.keys() == wanted.keys()
    for pair, own in moments.items():
        assert own == pytest.approx(wanted[pair], rel=1e-9, abs=1e-6)
