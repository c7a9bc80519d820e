"""Cleaning: empty and mostly-null columns, missing values, outliers, duplicates, variance.

Every operator that changes the schema from the data first runs one small fit aggregate
(null counts, fences, variances) and then applies a lazy projection or filter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import as_double, col, is_float, missing
from tabprep.functions.ranks import exact_quantiles, iqr_fences

#: About how many rows a task compares to find repeated ones or the latest of each key.
ROWS_COMPARED = 500_000
DEALT_BY = (T.IntegralType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def all_null_columns(df: DataFrame) -> list[str]:
    row = df.agg(*[F.count_if(~missing(df, c)).alias(c) for c in df.columns]).collect()[0]
    return [c for c in df.columns if row[c] == 0]


def drop_empty_columns(df: DataFrame, columns=None, also=()) -> DataFrame:
    """Drop ``columns`` if given; otherwise every column with no value, plus ``also``."""
    if columns is not None:
        drop = [c for c in columns if c in df.columns]
    else:
        drop = all_null_columns(df) + [c for c in also if c in df.columns]
    keep = [c for c in df.columns if c not in set(drop)]
    return df.select(*[col(c) for c in keep])


def zero_fill(df: DataFrame, cols) -> DataFrame:
    """Nulls in ``cols`` become 0 of the column's own type."""
    cols = set(c for c in cols if c in df.columns)
    return df.select(*[F.coalesce(col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                       if c in cols else col(c) for c in df.columns])


def null_shares(df: DataFrame, cols) -> dict:
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(missing(df, c)).alias(c) for c in cols]).collect()[0]
    n = row["__rows"]
    return {c: (row[c] / n if n else 0.0) for c in cols}


def fill_auto(df: DataFrame, measures, protected, threshold: float = 0.5) -> DataFrame:
    """Zero-fill measures, then drop unprotected columns whose null share is above
    ``threshold`` (strictly); other nulls stay."""
    filled = zero_fill(df, measures)
    keep_always = set(protected) | set(measures)
    candidates = [c for c in filled.columns if c not in keep_always]
    shares = null_shares(df, candidates)
    drop = {c for c in candidates if shares[c] > threshold}
    return filled.select(*[col(c) for c in filled.columns if c not in drop])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no missing cell."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & ~missing(df, c)
    return df.where(cond)


def fill_zero(df: DataFrame) -> DataFrame:
    """Every null becomes 0; in text columns the text ``'0'``. Dates stay as they are."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.NumericType):
            if is_float(f.dataType):
                c = F.when(F.isnan(c), F.lit(0).cast(f.dataType)).otherwise(c)
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def column_modes(df: DataFrame, cols) -> dict:
    """Most frequent non-null value per column, smallest on ties; None if all null."""
    if not cols:
        return {}
    long = (df.select(*[col(c).cast("string").alias(c) for c in cols])
              .unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull()))
    vc = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    rows = vc.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("cnt")).alias("c"), F.col("value").alias("v")))
        .alias("mode")).collect()
    found = {r["column_name"]: r["mode"] for r in rows}
    return {c: found.get(c) for c in cols}


def fill_median_mode(df: DataFrame, numeric=None, text=None) -> DataFrame:
    """Numeric columns become double with nulls as the exact median; text columns take
    their mode. A column without values stays null."""
    numeric = list(numeric) if numeric is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = list(text) if text is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    medians = {c: q[0] for c, q in exact_quantiles(df, numeric, [0.5]).items()} if numeric else {}
    modes = column_modes(df, text)
    out = []
    for c in df.columns:
        if c in medians:
            v = as_double(df, c)
            m = medians[c]
            out.append((F.coalesce(v, F.lit(m)) if m is not None else v).alias(c))
        elif c in modes and modes[c] is not None:
            out.append(F.coalesce(col(c), F.lit(modes[c])).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def outside(df: DataFrame, c: str, lo: float, hi: float):
    v = as_double(df, c)
    return (v < lo) | (v > hi)


def outlier_rows(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the IQR fences; null is never an outlier."""
    _, _, lo, hi = iqr_fences(df, [column], k)[column]
    if lo is None:
        return df.where(F.lit(False))
    return df.where(outside(df, column, lo, hi))


@dataclass
class Fences:
    """Fitted IQR fences per column; ``transform`` clamps values into them."""

    bounds: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.bounds:
                v = as_double(df, c)
                _, _, lo, hi = self.bounds[c]
                if lo is not None:
                    v = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
                out.append(v.alias(c))
            else:
                out.append(col(c))
        return df.select(*out)

    def outlier_counts(self, df: DataFrame) -> dict:
        cols = [c for c, b in self.bounds.items() if b[2] is not None]
        if not cols:
            return {c: 0 for c in self.bounds}
        row = df.agg(*[F.count_if(outside(df, c, self.bounds[c][2], self.bounds[c][3])).alias(c)
                       for c in cols]).collect()[0]
        return {c: (int(row[c]) if c in cols else 0) for c in self.bounds}


def fit_fences(df: DataFrame, cols, k: float = 1.5) -> Fences:
    cols = [c for c in cols if c in df.columns]
    return Fences(iqr_fences(df, cols, k) if cols else {})


def cap_outliers(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """Clamp each column to its own IQR fences; capped columns become double."""
    return fit_fences(df, cols, k).transform(df)


def remove_outliers(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """Sequential removal: each column's fences come from the rows that survived the
    previous columns; when a column has an outlier, only rows inside its fences stay (so
    its null rows go too)."""
    out = df
    for c in [c for c in cols if c in df.columns]:
        _, _, lo, hi = iqr_fences(out, [c], k)[c]
        if lo is None:
            continue
        n_out = out.where(outside(out, c, lo, hi)).limit(1).count()
        if n_out:
            v = as_double(out, c)
            out = out.where((v >= lo) & (v <= hi))
    return out


def log_outliers(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """``log1p`` of a column that has an outlier and only positive values (a null blocks
    it). The listed columns come back as double either way."""
    cols = [c for c in cols if c in df.columns]
    fences = iqr_fences(df, cols, k)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        v = as_double(df, c)
        _, _, lo, hi = fences[c]
        aggs += [F.count_if(v > 0).alias(f"{c}__pos"),
                 (F.count_if(outside(df, c, lo, hi)) if lo is not None else F.lit(0))
                 .alias(f"{c}__out")]
    row = df.agg(*aggs).collect()[0]
    transform = {c for c in cols
                 if row[f"{c}__out"] > 0 and row[f"{c}__pos"] == row["__rows"]}
    return df.select(*[(F.log1p(as_double(df, c)) if c in transform else as_double(df, c)).alias(c)
                       if c in cols else col(c) for c in df.columns])


def dealt(df: DataFrame, by, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``by`` columns in the same task, and at most about ``ROWS_COMPARED`` rows in one.

    A small table stays as it is. What a task reads and holds then depends neither on the size of files
    nor on the session's number of shuffle partitions.
    """
    tasks = math.ceil((df.count() if rows is None else rows) / ROWS_COMPARED)
    if not by or tasks <= 1:
        return df
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *[col(c) for c in by])


def drop_duplicates(df: DataFrame, rows: int | None = None, by=()) -> DataFrame:
    """Remove whole-row repeats, keeping one of each; null equals null.

    Every task holds the rows that it compares, so many ``rows`` (counted if not given) are dealt over the
    tasks first. Further steps that group the rows by the ``by`` columns find them dealt by these.
    """
    # 0.0 and -0.0 are equal, as are all NaNs, so Spark would deal rows again that were dealt by floats
    return dealt(df, by or [f.name for f in df.schema.fields if isinstance(f.dataType, DEALT_BY)], rows).dropDuplicates()


def variance_decisions(df: DataFrame, cols=None, threshold: float = 0.01) -> DataFrame:
    """Population variance of each numeric column and whether it is kept (> threshold)."""
    spark = df.sparkSession
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    row = df.agg(*[F.var_pop(as_double(df, c)).alias(c) for c in cols]).collect()[0] if cols else {}
    rows = [(c, row[c], bool(row[c] is not None and row[c] > threshold)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, variance double, kept boolean")


def drop_low_variance(df: DataFrame, cols=None, threshold: float = 0.01, protect=()) -> DataFrame:
    """Drop numeric columns whose population variance is not above ``threshold``."""
    decisions = variance_decisions(df, cols, threshold).collect()
    drop = {r["column_name"] for r in decisions if not r["kept"] and r["column_name"] not in protect}
    return df.select(*[col(c) for c in df.columns if c not in drop])

