"""The recap reconciliation against a pandas version, and what a load profile writes."""

import os

import pandas as pd
import pytest

from tabprep.plans import surveillance, village, village_jobs

KEYS = ["period", "unit_key", "district_key"]
MEASURES = ["cases", "recovered", "deaths"]


def monthly(frame, side):
    sums = frame.groupby(KEYS)[MEASURES].sum(min_count=1)
    return sums.astype("Int64").add_prefix(f"{side}_").assign(**{side: True})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_matches_pandas(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = village_jobs.parsed_recaps(spark, folder).good.drop("line_no").toPandas()
    lines = lines.drop_duplicates().dropna(subset=["period", "unit_id", "district"])
    lines["unit_key"] = lines["unit_id"].str.strip().str.upper()
    lines["district_key"] = lines["district"].str.strip().str.upper()
    current = village_jobs.current_reports(spark, folder).select(*KEYS, *MEASURES).toPandas()
    want = pd.concat([monthly(lines, "recap"), monthly(current, "reports")], axis=1)

    def status(row):
        if row["reports"] is not True:
            return "recap_only"
        if row["recap"] is not True:
            return "reports_only"
        pairs = [(row[f"recap_{c}"], row[f"reports_{c}"]) for c in MEASURES]
        same = all((pd.isna(a) and pd.isna(b)) or (pd.notna(a) and pd.notna(b) and a == b)
                   for a, b in pairs)
        return "equal" if same else "different"

    want = {(int(k[0]), *k[1:]): status(row) for k, row in want.iterrows()}
    got = surveillance.recap_reconciliation(spark, folder).collect()
    assert len(got) == len(want)
    assert {tuple(r[k] for k in KEYS): r["status"] for r in got} == want


def test_load_profile_writes_size_repeats_and_flags(spark, tmp_path, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    monkeypatch.setattr(village, "run_folder", lambda spark, job: str(tmp_path / job))
    profile = village.load_profile(spark, folder)
    rows = village.reports(spark, folder).toPandas()
    base = str(tmp_path / "load_profile")
    size = spark.read.parquet(f"{base}/table_info").first()
    assert (size.row_count, size.column_count) == rows.shape
    assert size.cell_count == rows.size
    assert profile.count() == rows.shape[1]
    for part, job in (("duplicate_summary", village.duplicate_summary),
                      ("integrity_flags", village.integrity_flags)):
        written = spark.read.parquet(f"{base}/{part}")
        assert sorted(map(str, written.collect())) == sorted(map(str, job(spark, folder).collect()))
