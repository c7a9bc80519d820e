"""The default cleaning job and its report.

Order: drop all-null columns (plus any named ``also``), fill missing values, drop
unprotected columns that are mostly null, remove repeated rows, treat outliers, check
consistency, then optionally encode and scale. The null profile that drives the first
three steps is one aggregate; the deduplicated table is persisted once because the
fences, the report and the output all read it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col, missing
from tabprep.operators import cleaning as C
from tabprep.operators import features as FE
from tabprep.operators import profile as P
from tabprep.roles import Roles


@dataclass
class CleanResult:
    df: DataFrame
    steps: list = field(default_factory=list)
    metrics: dict = field(default_factory=dict)
    dropped_columns: list = field(default_factory=list)
    capped: dict = field(default_factory=dict)
    fences: dict = field(default_factory=dict)
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached deduplicated table once the caller has written its outputs."""
        if self.cached is not None:
            self.cached.unpersist()

    def beside(self, columns: dict[str, Column]) -> DataFrame:
        """The cleaned rows with further columns, computed before outliers were capped."""
        return C.Fences(self.fences).transform(self.cached.withColumns(columns))

    def report(self) -> DataFrame:
        """One row per metric (value as double)."""
        spark = self.df.sparkSession
        rows = [(k, float(v) if v is not None else None) for k, v in self.metrics.items()]
        return spark.createDataFrame(rows, "metric string, value double")

    def step_log(self) -> DataFrame:
        spark = self.df.sparkSession
        rows = [(i + 1, s, d) for i, (s, d) in enumerate(self.steps)]
        return spark.createDataFrame(rows, "step int, action string, detail string")


def clean(df: DataFrame, roles: Roles, drop_empty: bool = True, also=(), missing_strategy: str = "auto",
          outliers: str | None = "cap", dedup: bool = True, encode: bool = False,
          scale: bool = False, threshold: float = 0.5, k: float = 1.5,
          consistency: dict | None = None) -> CleanResult:
    """Run the cleaning steps in order and collect the figures of the run."""
    measures = [c for c in roles.measures if c in df.columns]
    protected = set(roles.protected)
    cols_before = list(df.columns)
    prof = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(missing(df, c)).alias(c) for c in cols_before]).collect()[0]
    n_before = prof["__rows"]
    nulls = {c: prof[c] for c in cols_before}
    steps, dropped = [], []
    out = df

    if drop_empty:
        empty = [c for c in cols_before if n_before and nulls[c] == n_before]
        named = [c for c in also if c in cols_before and c not in empty]
        gone = empty + named
        out = out.select(*[col(c) for c in out.columns if c not in set(gone)])
        dropped += gone
        steps.append(("drop_empty_columns", ",".join(gone)))

    filled = 0
    if missing_strategy == "auto":
        out = C.zero_fill(out, measures)
        filled = sum(nulls[c] for c in measures if c in out.columns)
        steps.append(("fill_measures_zero", ",".join(measures)))
        mostly = [c for c in out.columns if c not in protected and c not in measures
                  and n_before and nulls[c] / n_before > threshold]
        out = out.select(*[col(c) for c in out.columns if c not in set(mostly)])
        dropped += mostly
        steps.append(("drop_mostly_null_columns", ",".join(mostly)))
    elif missing_strategy == "drop":
        out = C.drop_null_rows(out)
        steps.append(("drop_null_rows", ""))
    elif missing_strategy == "fill_zero":
        out = C.fill_zero(out)
        filled = sum(nulls[c] for c in out.columns)
        steps.append(("fill_zero", ""))
    elif missing_strategy == "fill_median":
        out = C.fill_median_mode(out)
        filled = sum(nulls[c] for c in out.columns)
        steps.append(("fill_median_mode", ""))

    if dedup:
        out = C.drop_duplicates(out, n_before)
        steps.append(("drop_duplicates", ""))
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    cached = out

    capped, fences = {}, {}
    if outliers == "cap":
        fitted = C.fit_fences(out, measures, k)
        fences = fitted.bounds
        capped = fitted.outlier_counts(out)
        out = fitted.transform(out)
        steps.append(("cap_outliers", ",".join(f"{c}:{capped.get(c, 0)}" for c in measures)))
    elif outliers == "remove":
        out = C.remove_outliers(out, measures, k)
        steps.append(("remove_outliers", ",".join(measures)))
    elif outliers == "log_transform":
        out = C.log_outliers(out, measures, k)
        steps.append(("log_outliers", ",".join(measures)))

    if consistency:
        steps.append(("consistency_checks", ",".join(r for r, _, _ in consistency.get("sums", []))))
    if encode:
        cats = [c for c in roles.categories if c in out.columns and c not in roles.keys]
        out = FE.label_encode(out, cats, in_place=True)
        steps.append(("label_encode", ",".join(cats)))
    if scale:
        nums = [c for c in out.columns if c in roles.counts or c in measures]
        out = FE.standardize(out, nums)
        steps.append(("standardize", ",".join(nums)))

    n_after = out.count()
    metrics = {
        "rows_before": n_before, "rows_after": n_after, "rows_removed": n_before - n_after,
        "columns_before": len(cols_before), "columns_after": len(out.columns),
        "columns_removed": len(cols_before) - len(out.columns),
        "null_cells_before": sum(nulls.values()), "measure_nulls_filled": filled,
    }
    for c in measures:
        metrics[f"capped_{c}"] = capped.get(c, 0)
    return CleanResult(out, steps, metrics, dropped, capped, fences, cached)
