"""Each batch job with a reference SQL file against that SQL, run by DuckDB on the same tables."""

import os
from pathlib import Path

import pytest

from tabprep.plans import surveillance, village, village_jobs
from tests.oracle import compare

SQL_DIR = Path(village.__file__).parent / "sql"
MODULES = [village, village_jobs, surveillance]
JOBS = {p.stem: getattr(m, p.stem) for p in SQL_DIR.glob("*.sql") for m in MODULES
        if hasattr(m, p.stem)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    compare(JOBS[name](spark, folder), folder, sql)
