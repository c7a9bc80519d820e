"""Integration of the cleaned report table: correlation analysis, engineered feature families,
and a report of what was found and added."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col, numeric_columns, string_columns
from tabprep.operators import cleaning as C
from tabprep.operators import features as FE
from tabprep.operators import pca as PC
from tabprep.operators import stats as S
from tabprep.plans.village import COUNTS, risk_components
from tabprep.plans.village_jobs import default_clean
from tabprep.roles import REPORT_ROLES
from tabprep.session import case_sensitive_session, run_folder

FAMILIES = ["rates", "risk", "group", "rank", "burden", "category"]
PER_FAMILY = 5


# The counts to predict, as reported: capping can leave a measure with a single value.
REPORTED = {t: f"reported_{t}" for t in REPORT_ROLES.targets}


@dataclass
class Integration:
    """``df``: the integrated table; ``targets``: the same with the ``REPORTED`` columns."""

    df: DataFrame
    original: list
    families: dict
    figures: dict = field(default_factory=dict)
    redundant: DataFrame | None = None
    targets: DataFrame | None = None


def integrate(df: DataFrame, roles=REPORT_ROLES, carried=()) -> Integration:
    """Correlation and covariance analysis, low-variance drop (measures exempt), then the engineered
    families in order: rates, risk score, district statistics, percentile ranks, burden
    and category codes. A family whose inputs are absent is skipped. ``carried`` columns pass
    through. Redundant features are reported, not dropped.

    Ranks, codes and moments are fitted on ``df`` itself, so no fit repeats the joins before it."""
    counts = [c for c in COUNTS if c in df.columns]
    moments = S.co_moments(df, counts)
    pairs = moments.pairwise()
    values = S.correlation_values(df, counts, pairs)
    strength = {r["strength"]: r["count"] for r in
                S.correlation_pairs(df, counts, values=values).groupBy("strength").count().collect()}
    cov_pairs = S.covariance_pairs(df, counts, moments=pairs).count()
    redundant = S.redundant_features(df, counts, moments=pairs)
    model = PC.fit_pca(df, counts, moments)
    # measures are the prediction targets: capping can flatten them, but they stay
    decisions = C.variance_decisions(df, numeric_columns(df, carried)).collect()
    low = [r["column_name"] for r in decisions
           if not r["kept"] and r["column_name"] not in roles.measures]
    out = df.select(*[col(c) for c in df.columns if c not in set(low)])
    original = [c for c in out.columns if c not in carried]
    have = set(original)
    families: dict = {}

    def add(name, new):
        nonlocal out
        before = set(out.columns)
        out = new
        families[name] = [c for c in out.columns if c not in before]

    if {"cases", "deaths", "recovered"} <= have:
        add("rates", FE.rate_features(out, {"recovery_rate": ("recovered", "cases"),
                                            "mortality_rate": ("deaths", "cases")},
                                      {"total_cases": "cases", "active_cases": "in_care"}))
        add("risk", FE.risk_score(out, risk_components(out)))
    if roles.group in have and "cases" in have:
        add("group", FE.ratio_to_group_mean(FE.attach_group_stats(out, roles.group, "cases"),
                                            roles.group, "cases"))
    add("rank", FE.percentile_rank(out, [m for m in roles.measures if m in have], source=df))
    if {"cases", "deaths", "recovered"} <= have:
        add("burden", FE.burden_index(out, "cases", "deaths", "recovered"))
    add("category", FE.label_encode(out, [c for c in roles.categories if c in have], source=df))
    ratio = model.explained_ratio
    cum = model.cumulative_ratio
    figures = {"high_correlation_pairs": strength.get("high", 0),
               "moderate_correlation_pairs": strength.get("moderate", 0),
               "high_covariance_pairs": cov_pairs,
               "low_variance_dropped": len(low),
               "redundant_features": redundant.count(),
               "pc1_variance_share": float(ratio[0]) if len(ratio) else None,
               "components_for_80pct": int((cum <= 0.8).sum()) + 1 if len(cum) else None}
    return Integration(out, original, families, figures, redundant)


def integrated(spark: SparkSession, folder: str, base: str) -> tuple[Integration, dict]:
    """Clean and integrate, writing both tables under ``base``; the returned
    integration's tables are read back from storage.

    The written table also has a true/false column per value of the text columns that are no keys
    and have few values; some of their names differ in case alone, so only a case-sensitive
    session can select them.
    """
    cleaning = default_clean(spark, folder)
    cleaned_path = os.path.join(base, "cleaned")
    before = {name: F.coalesce(col(t).cast("double"), F.lit(0.0)) for t, name in REPORTED.items()}
    cleaning.beside(before).write.mode("overwrite").parquet(cleaned_path)
    cleaning.release()
    wide = case_sensitive_session(spark)
    cleaned = wide.read.parquet(cleaned_path)
    result = integrate(cleaned, carried=tuple(REPORTED.values()))
    path = os.path.join(base, "integrated")
    texts = string_columns(cleaned, REPORT_ROLES.keys)
    FE.one_hot(result.df, texts, source=cleaned).write.mode("overwrite").parquet(path)
    result.redundant.write.mode("overwrite").parquet(os.path.join(base, "redundant_features"))
    result.targets = spark.read.schema(result.df.schema).parquet(path)
    result.df = result.targets.drop(*REPORTED.values())
    result.figures["rows_before"] = cleaning.metrics["rows_after"]
    result.figures["columns_before"] = len(cleaned.columns) - len(REPORTED)
    return result, cleaning.metrics


def integrate_features(spark, folder):
    """The cleaned report table with every engineered feature family, as written."""
    result, _ = integrated(spark, folder, run_folder(spark, "integrate"))
    return result.df


def analysis_view(spark, folder):
    """Original columns plus the first five features of each engineered family."""
    result, _ = integrated(spark, folder, run_folder(spark, "analysis_view"))
    cols = list(result.original)
    for fam in FAMILIES:
        cols += result.families.get(fam, [])[:PER_FAMILY]
    return result.df.select(*[col(c) for c in cols])


def _integration_rows(result: Integration) -> list:
    rows = [("rows_before", float(result.figures["rows_before"])),
            ("columns_before", float(result.figures["columns_before"])),
            ("columns_after", float(len(result.df.columns))),
            ("columns_added", float(sum(len(v) for v in result.families.values())))]
    rows += [(f"new_{fam}_features", float(len(result.families.get(fam, [])))) for fam in FAMILIES]
    for k in ("high_correlation_pairs", "moderate_correlation_pairs", "high_covariance_pairs",
              "low_variance_dropped", "redundant_features", "pc1_variance_share",
              "components_for_80pct"):
        v = result.figures[k]
        rows.append((k, None if v is None else float(v)))
    return rows


def integration_report(spark, folder):
    """Integration figures, one metric per row (rows after integration come from the
    written table's footers)."""
    result, _ = integrated(spark, folder, run_folder(spark, "integration_report"))
    rows = _integration_rows(result)
    rows.insert(2, ("rows_after", float(result.df.count())))
    return spark.createDataFrame(rows, "metric string, value double")
