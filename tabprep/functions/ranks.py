"""Exact ranks and quantiles without funnelling a column through one task.

The building block is a *value-count table*: one row per (group, distinct value) with its
row count, built by a partial (map-side) aggregation, so a value held by a third of all
rows is a single row here. Ranks need a running count over the sorted values of each
group. A window ordered over a whole group would put every distinct value of that group
into one task, so the values are first cut into ``buckets`` ranges at approximate
quantile boundaries (collected once, then fixed literals, so every re-execution assigns
the same ranges). Running counts are taken within each range, and the small table of
per-range totals supplies each range's offset.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import as_double

DEFAULT_BUCKETS = 64


def value_counts(df: DataFrame, cols, name_col: str = "column_name") -> DataFrame:
    """Long table (column_name, value double, cnt) over the non-null values of ``cols``."""
    cols = list(cols)
    sel = df.select(*[as_double(df, c).alias(c) for c in cols])
    long = sel.unpivot([], cols, name_col, "value").where(F.col("value").isNotNull())
    return long.groupBy(name_col, "value").agg(F.count(F.lit(1)).alias("cnt"))


def sort_key(df: DataFrame, value_col: str):
    """A double that never decreases as the value increases, used only to cut the values
    into ranges. Text maps to its first six UTF-8 bytes read as a big-endian number (UTF-8
    byte order is code-point order, which is how Spark compares text)."""
    dtype = df.schema[value_col].dataType
    v = F.col(value_col)
    if isinstance(dtype, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(v, "UTF-8"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(v.cast("timestamp")).cast("double")
    return v.cast("double")


@dataclass
class RankTable:
    """``df`` holds group columns, the value, ``cnt``, ``below`` (rows of the group with a
    strictly smaller value) and ``total`` (rows of the group). ``distinct`` maps each
    group tuple to its number of distinct values."""

    df: DataFrame
    distinct: dict
    group_cols: list


def rank_table(vc: DataFrame, group_cols, value_col: str = "value", count_col: str = "cnt",
               buckets: int = DEFAULT_BUCKETS) -> RankTable:
    g = list(group_cols)
    spark = vc.sparkSession
    probs = [i / buckets for i in range(1, buckets)]
    key = sort_key(vc, value_col)
    fit = (vc.groupBy(*g)
             .agg(F.count(F.lit(1)).alias("_nd"),
                  F.percentile_approx(key, probs, 10000).alias("_b"))
             .collect())
    distinct = {tuple(r[c] for c in g): r["_nd"] for r in fit}
    schema = T.StructType([vc.schema[c] for c in g]
                          + [T.StructField("_b", T.ArrayType(T.DoubleType(), False), False)])
    bounds = spark.createDataFrame(
        [tuple(r[c] for c in g) + (sorted(set(float(b) for b in (r["_b"] or []))),)
         for r in fit], schema)

    bucketed = (vc.join(F.broadcast(bounds), g)
                  .withColumn("_bucket", F.size(F.filter("_b", lambda b: b < key)))
                  .drop("_b"))
    per_bucket = bucketed.groupBy(*g, "_bucket").agg(F.sum(count_col).alias("_bt"))
    wg = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket",
        (F.sum("_bt").over(wg.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_bt")).alias("_off"),
        F.sum("_bt").over(wg).alias("total"))
    # offsets has at most len(groups) * buckets rows: a proven bound for the broadcast.
    w = (Window.partitionBy(*g, "_bucket").orderBy(value_col)
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = (bucketed.join(F.broadcast(offsets), g + ["_bucket"])
                      .withColumn("below", F.col("_off") + F.sum(count_col).over(w)
                                  - F.col(count_col))
                      .drop("_bucket", "_off"))
    return RankTable(ranked, distinct, g)


def average_rank_pct(rt: RankTable, out: str = "pct") -> DataFrame:
    """Add ``100 * average 1-based rank of the tied values / group rows``."""
    avg_rank = F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)
    return rt.df.withColumn(out, F.lit(100.0) * avg_rank / F.col("total"))


def exact_quantiles(df: DataFrame, cols, probs, buckets: int = DEFAULT_BUCKETS,
                    counts: DataFrame | None = None) -> dict:
    """Linearly interpolated quantiles (position p * (n - 1) in sorted non-null values).

    Returns ``{column: [q for p in probs]}``; a column with no value maps to ``None``s.
    Only the handful of values that sit at the wanted positions reach the driver. Stored
    ``counts``, the ``value_counts`` of these columns, spare the pass over the rows.
    """
    cols = list(cols)
    probs = list(probs)
    vc = value_counts(df, cols).persist() if counts is None else counts
    try:
        rt = rank_table(vc, ["column_name"], buckets=buckets)
        below, cnt, total = F.col("below"), F.col("cnt"), F.col("total")
        conds = []
        for p in probs:
            pos = F.lit(float(p)) * (total - 1)
            for end in (F.floor(pos), F.ceil(pos)):
                conds.append((below <= end) & (end < below + cnt))
        hits = (rt.df.where(reduce(lambda a, b: a | b, conds))
                  .select("column_name", "value", "below", "cnt", "total").collect())
    finally:
        if counts is None:
            vc.unpersist()
    segments: dict = {}
    for r in hits:
        segments.setdefault(r["column_name"], []).append(r)
    result = {}
    for c in cols:
        segs = sorted(segments.get(c, []), key=lambda r: r["below"])
        if not segs:
            result[c] = [None] * len(probs)
            continue
        n = segs[0]["total"]

        def at(pos, segs=segs):
            for s in segs:
                if s["below"] <= pos < s["below"] + s["cnt"]:
                    return s["value"]
            raise AssertionError("quantile position not found")

        qs = []
        for p in probs:
            pos = float(p) * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = at(lo), at(hi)
            qs.append(v_lo + (pos - lo) * (v_hi - v_lo))
        result[c] = qs
    return result


def iqr_fences(df: DataFrame, cols, k: float = 1.5) -> dict:
    """``{column: (q1, q3, lower, upper)}`` from exact interpolated quartiles."""
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = qs[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out
