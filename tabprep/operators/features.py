"""Feature engineering: group statistics, ratios, ranks, rates, scores and encodings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import as_double, col, quote
from tabprep.functions.joins import join_lookup
from tabprep.functions.ranks import average_rank_pct, rank_table, value_counts


def group_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """mean, sample std, min, max and sum of ``column`` per ``by`` group (partial, then
    final hash aggregate). Null keys form no group; an all-null group sums to 0."""
    p = f"{by}_{column}"
    v = col(column)
    return (df.where(col(by).isNotNull())
              .groupBy(col(by).alias(by))
              .agg(F.avg(as_double(df, column)).alias(f"{p}_mean"),
                   F.stddev_samp(as_double(df, column)).alias(f"{p}_std"),
                   F.min(v).alias(f"{p}_min"), F.max(v).alias(f"{p}_max"),
                   F.coalesce(F.sum(v), F.lit(0).cast(df.schema[column].dataType))
                   .alias(f"{p}_sum")))


def attach_group_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Left-join the group statistics onto every row. The statistics table has one row per
    group; it is broadcast when there are few groups, otherwise the join shuffles and
    adaptive execution splits a hot group."""
    stats = group_stats(df, by, column)
    stat_cols = [c for c in stats.columns if c != by]
    stats = stats.withColumnRenamed(by, "_grp")
    groups = df.agg(F.count_distinct(col(by))).first()[0]
    joined = join_lookup(df, stats, col(by) == F.col("_grp"), "left", groups)
    return joined.select(*[col(c) for c in df.columns], *[col(c) for c in stat_cols])


def ratio_to_group_mean(df: DataFrame, by: str, column: str, out: str | None = None) -> DataFrame:
    """``x / group mean``; 0 when x or the mean is null or the mean is 0."""
    out = out or f"{column}_vs_{by}_mean"
    mean_col = f"{by}_{column}_mean"
    have_stats = mean_col in df.columns
    base = df if have_stats else attach_group_stats(df, by, column)
    res = base.withColumn(out, F.coalesce(F.try_divide(as_double(base, column), col(mean_col)),
                                          F.lit(0.0)))
    if not have_stats:
        res = res.drop(*[f"{by}_{column}_{s}" for s in ("mean", "std", "min", "max", "sum")])
    return res


def duplicate_rows(df: DataFrame, keys) -> DataFrame:
    """Every row whose key tuple (null equals null) occurs more than once.

    Repeated keys are found by a partial aggregation; the rows are then picked by a
    null-safe semi join against that (usually small) key table.
    """
    keys = list(keys)
    repeated = (df.groupBy(*[col(k).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).drop("_n"))
    alias = {k: f"_k{i}" for i, k in enumerate(keys)}
    repeated = repeated.select(*[F.col(quote(k)).alias(alias[k]) for k in keys])
    cond = reduce(lambda a, b: a & b, [col(k).eqNullSafe(F.col(alias[k])) for k in keys])
    return join_lookup(df, repeated, cond, "left_semi")


def percentile_rank(df: DataFrame, cols, suffix: str = "_percentile", source: DataFrame | None = None) -> DataFrame:
    """``100 * average rank / non-null count`` per column; ties share their average rank
    and nulls stay null. Ranks come from the distributed rank table; each column's
    value-to-rank table is joined back (broadcast when its distinct count allows). Ranks are
    taken from ``source`` if given: a table with these columns that is cheaper to read."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    rt = rank_table(value_counts(df if source is None else source, cols), ["column_name"])
    pct = average_rank_pct(rt).select("column_name", "value", "pct")
    out = df
    for c in cols:
        lookup = pct.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("pct").alias(f"{c}{suffix}"))
        out = join_lookup(out, lookup, as_double(out, c) == F.col(f"_v_{c}"), "left",
                          rt.distinct.get((c,), 0)).drop(f"_v_{c}")
    return out


def safe_rate(num, den):
    """``num / den`` when ``den > 0``; null when the numerator is missing; else 0."""
    return (F.when(den > 0, num.cast("double") / den.cast("double"))
             .otherwise(F.lit(0.0)))


def rate_features(df: DataFrame, rates: dict, aliases: dict) -> DataFrame:
    """Add ``rates`` (``name -> (numerator, denominator)``) and alias copies
    (``new -> existing``)."""
    out = df
    for name, (num, den) in rates.items():
        if num in df.columns and den in df.columns:
            out = out.withColumn(name, safe_rate(col(num), col(den)))
    for new, old in aliases.items():
        if old in df.columns:
            out = out.withColumn(new, col(old))
    return out


def population_moments(df: DataFrame, exprs: dict) -> dict:
    """``{name: (mean, population std)}`` of each expression, in one aggregate."""
    row = df.agg(*[F.struct(F.avg(e).alias("m"), F.stddev_pop(e).alias("s")).alias(n)
                   for n, e in exprs.items()]).collect()[0]
    return {n: (row[n]["m"], row[n]["s"]) for n in exprs}


def zscore(e, mean, std):
    """``(x - mean) / std``; 0 for a constant column; null stays null."""
    if mean is None:
        return e.cast("double")
    if not std:
        return F.when(e.isNotNull(), F.lit(0.0))
    return (e.cast("double") - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, cols=None) -> DataFrame:
    """Z-score with the population mean and deviation of each column's non-null values."""
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    mom = population_moments(df, {c: as_double(df, c) for c in cols})
    return df.select(*[zscore(as_double(df, c), *mom[c]).alias(c) if c in mom else col(c)
                       for c in df.columns])


def risk_score(df: DataFrame, components, out: str = "risk_score") -> DataFrame:
    """Row mean of the population z-scores of ``components`` (expressions by name), with
    nulls taken as 0 first."""
    filled = {n: F.coalesce(e.cast("double"), F.lit(0.0)) for n, e in components.items()}
    mom = population_moments(df, filled)
    zs = [zscore(e, *mom[n]) for n, e in filled.items()]
    return df.withColumn(out, reduce(lambda a, b: a + b, zs) / F.lit(float(len(zs))))


def burden_index(df: DataFrame, cases: str, deaths: str, recovered: str,
                 weights=(1.0, 3.0, 1.5), out: str = "burden") -> DataFrame:
    """``w1*cases + w2*deaths + w3*(cases - recovered - deaths)``, unclamped."""
    c, d, r = (col(x).cast("double") for x in (cases, deaths, recovered))
    w1, w2, w3 = (F.lit(float(w)) for w in weights)
    return df.withColumn(out, w1 * c + w2 * d + w3 * (c - r - d))


def label_codes(df: DataFrame, cols) -> dict:
    """Per column, a (value, code) table: distinct values with null as the text 'nan',
    numbered from 0 in code-point order, via the distributed rank table."""
    cols = [c for c in cols if c in df.columns]
    long = (df.select(*[F.coalesce(col(c).cast("string"), F.lit("nan")).alias(c) for c in cols])
              .unpivot([], cols, "column_name", "label")
              .groupBy("column_name", "label").agg(F.lit(1).cast("bigint").alias("cnt")))
    rt = rank_table(long, ["column_name"], value_col="label")
    codes = rt.df.select("column_name", "label", F.col("below").cast("int").alias("code"))
    return {c: (codes.where(F.col("column_name") == c).drop("column_name"), rt.distinct.get((c,), 0))
            for c in cols}


def label_encode(df: DataFrame, cols, in_place: bool = False, suffix: str = "_encoded",
                 source: DataFrame | None = None) -> DataFrame:
    """0-based codes in sorted order of the values (null counts as the label 'nan').
    ``in_place`` replaces the column; otherwise ``<col>_encoded`` is added. Values are taken from
    ``source`` if given: a table with these columns that is cheaper to read."""
    out = df
    for c, (codes, rows) in label_codes(df if source is None else source, cols).items():
        lk = codes.select(F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}"))
        out = join_lookup(out, lk, F.coalesce(col(c).cast("string"), F.lit("nan")) == F.col(f"_l_{c}"),
                          "left", rows).drop(f"_l_{c}")
        if in_place:
            out = out.withColumn(c, F.col(f"_c_{c}")).drop(f"_c_{c}")
        else:
            out = out.withColumnRenamed(f"_c_{c}", f"{c}{suffix}")
    return out


def text_levels(df: DataFrame, cols, max_levels: int = 10) -> dict[str, list[str]]:
    """The sorted non-null values of each text column that has at most ``max_levels`` of them.

    One pass for all columns. A task passes on at most one value more than that per column, which
    is enough to rule the column out.
    """
    cols = [c for c in cols if c in df.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[set[str]] = [set() for _ in cols]
        for batch in batches:
            for own, values in zip(seen, batch.columns):
                if len(own) <= max_levels:
                    own.update(islice((v for v in pc.unique(values).to_pylist() if v is not None and v not in own),
                                      max_levels + 1 - len(own)))
        rows = [(k, value) for k, own in enumerate(seen) for value in own]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()),
                                          pa.array([v for _, v in rows], pa.string())], names=["k", "value"])

    numbered = Window.partitionBy("k").orderBy("value")
    found = (df.select(*[col(c).alias(f"c{k}") for k, c in enumerate(cols)]).mapInArrow(run, "k int, value string")
             .distinct().withColumn("place", F.row_number().over(numbered))
             .where(F.col("place") <= max_levels + 1).collect()) if cols else []
    levels = {c: sorted(r.value for r in found if r.k == k) for k, c in enumerate(cols)}
    return {c: values for c, values in levels.items() if len(values) <= max_levels}


def level_flags(levels: dict[str, list[str]]) -> dict[str, Column]:
    """``<col>_<value>`` for each level: whether a row holds exactly that value; false for null."""
    return {f"{c}_{value}": col(c).eqNullSafe(F.lit(value)) for c, values in levels.items() for value in values}


def one_hot(df: DataFrame, cols, max_levels: int = 10, source: DataFrame | None = None) -> DataFrame:
    """``df`` with a true/false column per value of every text column with few values.

    No value is left out. Values that differ in case alone give such column names, which only a
    session with ``spark.sql.caseSensitive`` can write or select. Values are taken from ``source`` if
    given: a table with these columns that is cheaper to read.
    """
    levels = text_levels(df if source is None else source, cols, max_levels)
    return df.select("*", *[flag.alias(name) for name, flag in level_flags(levels).items()])
