"""The default integration and the run report's grading."""

import os

import numpy as np
import pytest

from tabprep.plans import integration
from tabprep.plans.village import reports
from tabprep.session import case_sensitive_session, run_folder


def test_integration_adds_every_family_and_keeps_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = reports(spark, folder)
    result = integration.integrate(table)
    assert result.df.count() == table.count()
    assert set(integration.FAMILIES) <= set(result.families)
    new = [c for f in integration.FAMILIES for c in result.families[f]]
    assert len(new) == len(set(new))
    assert set(result.df.columns) == set(result.original) | set(new)
    for m in ("cases", "recovered", "deaths"):
        assert m in result.df.columns
    assert 0.0 <= result.figures["pc1_variance_share"] <= 1.0
    # rates are 0 where there are no cases and never negative for non-negative counts
    bad = result.df.where("cases <= 0 AND (recovery_rate <> 0 OR mortality_rate <> 0)").count()
    assert bad == 0


@pytest.fixture(scope="module")
def integrated(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = run_folder(spark, "integration_test")
    return base, integration.integrated(spark, folder, base)[0]


def test_the_written_table_has_a_column_per_text_value(spark, integrated):
    base, result = integrated
    written = case_sensitive_session(spark).read.parquet(os.path.join(base, "integrated"))
    flags = [name for name, kind in written.dtypes if kind == "boolean"]
    provinces = {r[0] for r in written.select("province").distinct().collect() if r[0] is not None}
    assert {f"province_{p}" for p in provinces} == {f for f in flags if f.startswith("province_")}
    assert not [f for f in flags if f.startswith("source_file_")]
    assert "boolean" not in dict(result.df.dtypes).values()
