"""Values at the edges: white space in files, constant columns, missing settings, k-means starts."""
import os
from glob import glob

import numpy as np
import pytest

from tabprep.operators import cleaning, profile
from tabprep.operators import stats as S
from tabprep.plans import village, village_jobs
from tabprep.session import CHECKPOINT_CONF, shared_root


def test_written_recaps_keep_white_space(spark, sf001):
    units = village_jobs.clean_monthly_files(spark, sf001).select("unit_id")
    parsed = village_jobs.load_monthly_recaps(spark, sf001).select("unit_id")
    spaced = "unit_id != trim(unit_id)"
    assert parsed.where(spaced).count() > 0
    assert {r[0] for r in units.where(spaced).collect()} == {r[0] for r in parsed.where(spaced).collect()}


def test_no_correlation_with_a_column_constant_on_the_shared_rows(spark):
    rows = [(0.1, float(i), float(i * i)) for i in range(50)] + [(7.3, None, 1.0), (9.9, None, 2.0)]
    r = S.correlation_values(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    assert r["a", "b"] is None and r["a", "c"] is not None and r["b", "b"] == 1.0


class _Cluster:
    """Stands in for a session on a cluster that names no shared folder."""
    master = "spark://host:7077"

    def __init__(self):
        self.conf = self.sparkContext = self

    def get(self, key, default=None):
        return default


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match=CHECKPOINT_CONF):
        shared_root(_Cluster())


def test_many_rows_are_compared_in_more_tasks(spark, monkeypatch):
    # made-up rows, each one twice; zeros of both signs are equal, as are nulls
    rows = [(i, None if i % 3 else "a", zero) for i in range(500) for zero in (0.0, -0.0)]
    df = spark.createDataFrame(rows, "id long, name string, value double")
    monkeypatch.setattr(cleaning, "ROWS_COMPARED", 20)
    found = cleaning.drop_duplicates(df)
    assert found.rdd.getNumPartitions() == 50
    assert sorted(r.id for r in found.collect()) == list(range(500))


def test_rows_are_dealt_before_they_are_compared_whatever_the_shuffle_partitions(spark, monkeypatch):
    df = spark.range(1000).selectExpr("id % 500 AS id", "id % 500 % 7 AS value")
    monkeypatch.setattr(cleaning, "ROWS_COMPARED", 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = cleaning.drop_duplicates(df, by=["id"])
        tasks = [len(rows) for rows in found.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(tasks) == 50 and sum(tasks) == 500 and max(tasks) < 50


def test_moments_skip_nulls_by_pair(spark):
    rows = [(1.0, 2.0), (None, 5.0), (3.0, None), (5.0, 4.0)]
    found = S.co_moments(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).pairwise()
    assert found["a", "b"]["n"] == 2 and found["a", "b"]["cov"] == pytest.approx(4.0)
    assert found["a", "a"]["cov"] == pytest.approx(4.0) and found["b", "b"]["n"] == 3


def test_risk_ranking_removes_repeated_rows_once(spark, sf001):
    ranked = village_jobs.district_risk_ranking(spark, sf001)
    reports = [f for f in ranked.inputFiles() if "village_reports" in f]
    assert len(ranked.collect()) == 20 and not reports


def test_flags_search_repeated_rows_in_bounded_tasks(spark, monkeypatch):
    # made-up counts, with one repeated row
    df = spark.createDataFrame([(i % 99, 1) for i in range(100)], "id long, cases long")
    searched, search = [], cleaning.drop_duplicates
    monkeypatch.setattr(profile, "drop_duplicates", lambda table: searched.append(table) or search(table))
    assert tuple(profile.integrity_flags(df, ["cases"]).first()) == (False, True, False, 0)
    assert tuple(profile.integrity_flags(df.limit(99), ["cases"]).first()) == (False, False, False, 0)
    assert len(searched) == 2


def test_load_profile_searches_repeated_rows_once(spark, sf001, monkeypatch):
    flags = profile.integrity_flags(village.reports(spark, sf001), village.MEASURES).collect()
    monkeypatch.setattr(profile, "drop_duplicates", lambda table: pytest.fail("searched again"))
    root = shared_root(spark)
    before = set(glob(f"{root}/tabprep/load_profile/*"))
    assert village.load_profile(spark, sf001).count() == 22
    written, = set(glob(f"{root}/tabprep/load_profile/*")) - before
    assert spark.read.parquet(f"{written}/integrity_flags").collect() == flags
