"""Run a query's reference SQL in DuckDB over the same parquet tables and compare."""

import datetime
import math
import os

import duckdb

TABLES = ["village_reports", "villages", "provinces", "recap_lines"]

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
    "BIGINT[]": "array<bigint>", "VARCHAR[]": "array<string>", "DOUBLE[]": "array<double>",
    "DATE[]": "array<date>",
}


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [DUCK_TO_SPARK.get(str(d[1]), str(d[1])) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _close(a, b, rel=1e-7, abs_=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str):
    names, types, expected = run_sql(folder, sql)
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert got_types == types, list(zip(names, got_types, types))
    compare_rows(spark_df, expected)


def compare_rows(spark_df, expected):
    """Same multiset of rows, floats compared with a tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda row: tuple(_norm(v) for v in row)
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
