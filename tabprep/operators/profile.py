"""Profiling and validation: shape, missing values, summaries, duplicates, rules, outliers.

Each profile is one aggregate over the table (all columns batched into a single pass)
followed by work on a result whose size depends on the number of columns, not rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import as_double, col, missing, type_name
from tabprep.functions.ranks import exact_quantiles, iqr_fences
from tabprep.operators.cleaning import drop_duplicates


def _any(conds):
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def table_info(df: DataFrame) -> DataFrame:
    """Rows, columns and cells."""
    ncol = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(ncol).cast("bigint").alias("column_count"),
        (F.col("row_count") * F.lit(ncol)).cast("bigint").alias("cell_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and one null count per column, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(missing(df, c)).alias(c) for c in df.columns])


def _unpivot_counts(wide: DataFrame, cols, name="column_name", value="null_count"):
    return wide.unpivot(["__rows"], list(cols), name, value)


def missing_summary(df: DataFrame, top: int | None = None) -> DataFrame:
    """Null count and share per column, most missing first, ties by column name."""
    long = _unpivot_counts(null_counts(df), df.columns)
    pct = F.lit(100.0) * F.col("null_count") / F.col("__rows")
    # One row per column: the ordering window sees len(df.columns) rows.
    rank = F.row_number().over(Window.orderBy(F.desc("null_count"), F.asc("column_name")))
    out = long.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                      pct.alias("null_pct"), (F.lit(100.0) - pct).alias("complete_pct"),
                      rank.alias("missing_rank"))
    if top is not None:
        out = out.where(F.col("missing_rank") <= top)
    return out


def nulls_in_row(df: DataFrame) -> F.Column:
    return reduce(lambda a, b: a + b, [missing(df, c).cast("int") for c in df.columns])


def missing_per_row(df: DataFrame) -> DataFrame:
    """Histogram of the number of null cells per row."""
    return (df.select(nulls_in_row(df).alias("nulls_in_row"))
              .groupBy("nulls_in_row").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("complete", F.col("nulls_in_row") == 0))


def completeness_score(df: DataFrame) -> DataFrame:
    """Total cells, null cells and ``100 * (cells - nulls) / cells``."""
    ncol = len(df.columns)
    nulls = reduce(lambda a, b: a + b, [F.count_if(missing(df, c)) for c in df.columns])
    agg = df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells"))
    cells = (F.col("rows") * F.lit(ncol)).cast("bigint")
    return agg.select(cells.alias("cells"), F.col("null_cells").cast("bigint").alias("null_cells"),
                      F.try_divide(F.lit(100.0) * (cells - F.col("null_cells")), cells)
                      .alias("completeness_pct"))


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    spark = df.sparkSession
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    moments = df.agg(*[F.struct(F.count(col(c)).alias("n"), F.avg(as_double(df, c)).alias("mean"),
                                F.stddev_samp(as_double(df, c)).alias("std"),
                                F.min(as_double(df, c)).alias("min"),
                                F.max(as_double(df, c)).alias("max")).alias(c)
                       for c in cols]).collect()[0]
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        m = moments[c]
        rows.append((c, int(m["n"]), m["mean"], m["std"], m["min"], *qs[c], m["max"]))
    schema = ("column_name string, n bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def describe_categorical(df: DataFrame, cols=None, examples: int = 10) -> DataFrame:
    """Distinct count, mode (smallest on ties), null count and example values per column.

    The value-count table is built by a partial aggregation; the examples are a per-column
    top-k whose partial limit runs before the shuffle.
    """
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = (df.select(*[col(c).cast("string").alias(c) for c in cols])
              .unpivot([], cols, "column_name", "value"))
    vc = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    nn = F.col("value").isNotNull()
    summary = vc.groupBy("column_name").agg(
        F.count_if(nn).alias("distinct_count"),
        F.min_by(F.when(nn, F.col("value")),
                 F.when(nn, F.struct((-F.col("cnt")).alias("c"), F.col("value").alias("v"))))
         .alias("mode"),
        F.max(F.when(nn, F.col("cnt"))).alias("mode_count"),
        F.coalesce(F.max(F.when(~nn, F.col("cnt"))), F.lit(0)).alias("null_count"))
    # Nulls sort first, then the smallest values in code-point order.
    rn = F.row_number().over(Window.partitionBy("column_name")
                             .orderBy(F.col("value").asc_nulls_first()))
    ex = (vc.select("column_name", "value", rn.alias("rn")).where(F.col("rn") <= examples)
            .groupBy("column_name")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("rn", "value"))),
                             lambda s: s["value"]).alias("examples")))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    out = (F.broadcast(names).join(summary, "column_name", "left")
           .join(ex, "column_name", "left"))
    return out.select("column_name",
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                      "mode",
                      F.when(F.col("mode").isNotNull(), F.col("mode_count")).cast("bigint")
                      .alias("mode_count"),
                      F.col("null_count").cast("bigint").alias("null_count"),
                      F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def duplicate_summary(df: DataFrame, keys) -> DataFrame:
    """Surplus rows over the whole row and over ``keys``; null equals null."""
    keys = list(keys)
    whole = F.struct(*[col(c) for c in df.columns])
    key = F.struct(*[col(c) for c in keys])
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole).alias("distinct_rows"),
                 F.count_distinct(key).alias("distinct_keys"))
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("surplus_key_rows"))


def integrity_flags(df: DataFrame, measures, summary: DataFrame | None = None) -> DataFrame:
    """Any null cell, any repeated whole row, any negative measure. A stored ``summary``, the
    ``duplicate_summary`` of the table, spares the search for repeated rows."""
    measures = [c for c in measures if c in df.columns]
    neg_row = _any([col(c) < 0 for c in measures])
    distinct = (drop_duplicates(df).agg(F.count(F.lit(1)).alias("_distinct")) if summary is None
                else summary.select(F.col("distinct_rows").alias("_distinct")))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 F.bool_or(_any([missing(df, c) for c in df.columns])).alias("_null"),
                 F.count_if(neg_row).alias("_neg"))
    return agg.crossJoin(distinct).select(
        F.coalesce(F.col("_null"), F.lit(False)).alias("has_null"),
        (F.col("_rows") > F.col("_distinct")).alias("has_duplicate_row"),
        (F.col("_neg") > 0).alias("has_negative_measure"),
        F.col("_neg").cast("bigint").alias("negative_measure_rows"))


def consistency_checks(df: DataFrame, non_negative=(), sum_equals=(), parts_within=()) -> DataFrame:
    """Violations per rule, all rules counted in one pass.

    ``non_negative``: columns that must be >= 0 (null passes).
    ``sum_equals``: ``(rule, total, parts)``; violated when total differs from the sum of
    parts or any operand is null.
    ``parts_within``: ``(rule, total, parts)``; violated when total < sum of parts with null
    parts as 0; a null total passes; at least two parts are needed for the rule to apply.
    """
    have = set(df.columns)
    rules = []
    for c in non_negative:
        if c in have:
            rules.append((f"negative_{c}", F.coalesce(col(c) < 0, F.lit(False))))
    for name, total, parts in sum_equals:
        if total in have and all(p in have for p in parts):
            s = reduce(lambda a, b: a + b, [col(p) for p in parts])
            rules.append((name, F.coalesce(col(total) != s, F.lit(True))))
    for name, total, parts in parts_within:
        ps = [p for p in parts if p in have]
        if total in have and len(ps) >= 2:
            s = reduce(lambda a, b: a + b, [F.coalesce(col(p), F.lit(0)) for p in ps])
            rules.append((name, F.coalesce(col(total) < s, F.lit(False))))
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint, passed boolean")
    wide = df.agg(F.lit(0).alias("__rows"), *[F.count_if(c).alias(n) for n, c in rules])
    long = wide.unpivot(["__rows"], [n for n, _ in rules], "rule", "violations")
    return long.select("rule", F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def outlier_summary(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """IQR fences per column, with outlier counts, share and distinct outlying values."""
    spark = df.sparkSession
    cols = [c for c in cols if c in df.columns]
    fences = iqr_fences(df, cols, k)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        _, _, lo, hi = fences[c]
        if lo is None:
            aggs += [F.lit(0).alias(f"{c}__n"), F.array().cast("array<bigint>").alias(f"{c}__v")]
            continue
        out = (as_double(df, c) < lo) | (as_double(df, c) > hi)
        aggs += [F.count_if(out).alias(f"{c}__n"),
                 F.array_sort(F.collect_set(F.when(out, col(c).cast("bigint")))).alias(f"{c}__v")]
    row = df.agg(*aggs).collect()[0]
    rows = []
    for c in cols:
        q1, q3, lo, hi = fences[c]
        n = int(row[f"{c}__n"])
        rows.append((c, q1, q3, None if q1 is None else q3 - q1, lo, hi, n,
                     100.0 * n / row["__rows"] if row["__rows"] else None,
                     list(row[f"{c}__v"])))
    schema = ("column_name string, q1 double, q3 double, iqr double, lower double, "
              "upper double, outlier_count bigint, outlier_pct double, "
              "outlier_values array<bigint>")
    return spark.createDataFrame(rows, schema)


def boxplot_stats(df: DataFrame, cols, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts."""
    spark = df.sparkSession
    cols = [c for c in cols if c in df.columns]
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for c in cols:
        q1, med, q3 = qs[c]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"{c}__lo"),
                     F.lit(None).cast("double").alias(f"{c}__hi"), F.lit(0).alias(f"{c}__n")]
            continue
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
        v = as_double(df, c)
        aggs += [F.min(F.when(v >= lo, v)).alias(f"{c}__lo"),
                 F.max(F.when(v <= hi, v)).alias(f"{c}__hi"),
                 F.count_if((v < lo) | (v > hi)).alias(f"{c}__n")]
    row = df.agg(*aggs).collect()[0] if aggs else None
    rows = []
    for c in cols:
        q1, med, q3 = qs[c]
        rows.append((c, q1, med, q3, None if q1 is None else q3 - q1,
                     row[f"{c}__lo"], row[f"{c}__hi"], int(row[f"{c}__n"])))
    schema = ("column_name string, q1 double, median double, q3 double, iqr double, "
              "whisker_low double, whisker_high double, outlier_count bigint")
    return spark.createDataFrame(rows, schema)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, filled and null counts, null share and exact distinct count per column.

    Distinct values are counted on a value table built by partial aggregation: the
    columns are turned into (column, value-as-text) rows, which keeps values distinct byte
    for byte (the cast is injective for every supported type).
    """
    spark = df.sparkSession
    cols = df.columns
    nulls = null_counts(df)
    long = (df.select(*[col(c).cast("string").alias(c) for c in cols])
              .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    distinct = (long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
                    .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    types = spark.createDataFrame([(c, type_name(df.schema[c].dataType), i)
                                   for i, c in enumerate(cols)],
                                  "column_name string, data_type string, _pos int")
    nl = _unpivot_counts(nulls, cols)
    out = (F.broadcast(types).join(nl, "column_name").join(distinct, "column_name", "left"))
    return out.select(
        "column_name", "data_type",
        (F.col("__rows") - F.col("null_count")).cast("bigint").alias("non_null"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("__rows")).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k)."""
    order = [col(c) for c in ([order_by] if isinstance(order_by, str) else order_by)]
    return df.orderBy(*order).limit(n)


def null_mask(df: DataFrame, cols=None, keep=()) -> DataFrame:
    """0/1 missing indicator ``null_<c>`` for every column, beside the ``keep`` columns."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[col(c) for c in keep],
                     *[missing(df, c).cast("int").alias(f"null_{c}") for c in cols])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct count per column with exact null counts.

    One pass gives HyperLogLog++ estimates and null counts for all columns. Columns whose
    estimate is small are recounted exactly on their (small) value sets, so low
    cardinalities are exact and only large ones carry the sketch's error.
    """
    spark = df.sparkSession
    cols = df.columns
    row = df.agg(*[F.approx_count_distinct(col(c), rsd).alias(f"{c}__d") for c in cols],
                 *[F.count_if(missing(df, c)).alias(f"{c}__n") for c in cols]).collect()[0]
    small = [c for c in cols if row[f"{c}__d"] <= exact_below]
    exact = {}
    if small:
        long = (df.select(*[col(c).cast("string").alias(c) for c in small])
                  .unpivot([], small, "column_name", "value").where(F.col("value").isNotNull()))
        for r in (long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
                      .groupBy("column_name").count().collect()):
            exact[r["column_name"]] = r["count"]
        for c in small:
            exact.setdefault(c, 0)
    rows = [(c, int(exact.get(c, row[f"{c}__d"])), int(row[f"{c}__n"])) for c in cols]
    return spark.createDataFrame(rows, "column_name string, approx_distinct bigint, null_count bigint")


def approx_outlier_fences(df: DataFrame, cols, k: float = 1.5, accuracy: int = 1000) -> DataFrame:
    """IQR fences from approximate quartiles (rank error about n / accuracy) and exact
    counts of the values outside them; two passes, no value buffering."""
    spark = df.sparkSession
    cols = [c for c in cols if c in df.columns]
    qrow = df.agg(*[F.percentile_approx(as_double(df, c), [0.25, 0.75], accuracy).alias(c)
                    for c in cols]).collect()[0]
    fences = {}
    for c in cols:
        q = qrow[c]
        if q is None:
            fences[c] = (None, None, None, None)
        else:
            q1, q3 = float(q[0]), float(q[1])
            fences[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    counts = df.agg(*[F.count_if((as_double(df, c) < fences[c][2]) | (as_double(df, c) > fences[c][3]))
                      .alias(c) if fences[c][0] is not None else F.lit(0).alias(c)
                      for c in cols]).collect()[0]
    rows = [(c, *fences[c], int(counts[c])) for c in cols]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower double, upper double, "
              "outlier_count bigint")

