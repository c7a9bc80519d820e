"""Jobs that write tables: current versions, monthly recaps, validated reports, parsed and
cleaned recap files, the cleaned report table and the reports that go with them.

Each job writes its tables under a new folder below the session's shared folder
(``spark.checkpoint.dir``) and returns the main table read back from storage, which
also cuts the lineage of everything computed before it.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col, missing, string_columns
from tabprep.functions.ranks import average_rank_pct, iqr_fences, rank_table, value_counts
from tabprep.operators import cleaning as C
from tabprep.operators import current as CU
from tabprep.operators import features as FE
from tabprep.operators import gazetteer as G
from tabprep.operators import profile as P
from tabprep.plans.cleaning import clean
from tabprep.plans.village import (COUNTS, MEASURES, PARTS_RULES, SUM_RULES, reports,
                                   risk_components)
from tabprep.roles import REPORT_ROLES, Roles
from tabprep.session import case_sensitive_session, run_folder
from tabprep.sources.recap_files import RECAP_COLUMNS, parse_recap_lines
from tabprep.sources.tables import read_table

RECAP_ROLES = Roles(keys=("period", "unit_id", "unit_name", "district"),
                    measures=("cases", "recovered", "deaths"),
                    targets=("cases", "recovered", "deaths"), group="district",
                    categories=("province", "city"), counts=REPORT_ROLES.counts)


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """A small JSON document written through Spark, so it lands on the shared store."""
    spark.createDataFrame([(json.dumps(payload, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


# ---------------------------------------------------------------- current versions

def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    return CU.current_versions(reports(spark, folder))


def snapshot_current_reports(spark, folder):
    """Current version per unit, district and day, written partitioned by month and
    sorted by key within each file."""
    out = os.path.join(run_folder(spark, "current_reports"), "current")
    current = current_reports(spark, folder)
    (current.sortWithinPartitions("unit_key", "district_key", "report_date")
        .write.mode("overwrite").partitionBy("period").parquet(out))
    # read with the written schema, so the partition column keeps its type
    back = spark.read.schema(current.schema).parquet(out)
    return back.select(*[col(c) for c in current.columns])


def monthly_unit_recap(spark, folder):
    """Monthly recap per unit and district from current versions, written partitioned by
    period."""
    recap = CU.monthly_recap(current_reports(spark, folder), COUNTS)
    out = os.path.join(run_folder(spark, "monthly_recap"), "recap")
    recap.write.mode("overwrite").partitionBy("period").parquet(out)
    return spark.read.schema(recap.schema).parquet(out).select(*[col(c) for c in recap.columns])


def unit_month_percentile(spark, folder):
    """Each unit's monthly cases ranked against all units of the same month."""
    monthly = (current_reports(spark, folder)
               .groupBy("period", "unit_key", "district_key")
               .agg(F.sum("cases").cast("bigint").alias("cases")))
    return CU.percentile_within(monthly, "period", "cases", "cases_percentile").select(
        "period", "unit_key", "district_key", "cases", "cases_percentile")


# ---------------------------------------------------------------- gazetteer

def gazetteer_validation(spark, folder):
    """Issues of every report against the gazetteer; valid and rejected reports are
    written apart, the rejected ones with their issue codes."""
    checked = G.report_issues(reports(spark, folder), read_table(spark, folder, "villages"),
                              read_table(spark, folder, "provinces"))
    base = run_folder(spark, "gazetteer_validation")
    checked.write.mode("overwrite").parquet(os.path.join(base, "checked"))
    checked = spark.read.parquet(os.path.join(base, "checked"))
    checked.where(F.size("issues") == 0).drop("issues", "unit_key") \
        .write.mode("overwrite").parquet(os.path.join(base, "valid"))
    checked.where(F.size("issues") > 0) \
        .write.mode("overwrite").parquet(os.path.join(base, "rejected"))
    return G.issue_rows(checked)


# ---------------------------------------------------------------- recap files

def parsed_recaps(spark, folder):
    return parse_recap_lines(read_table(spark, folder, "recap_lines"))


def load_monthly_recaps(spark, folder):
    """Typed monthly rows; bad lines quarantined with a reason; header lines counted."""
    parsed = parsed_recaps(spark, folder)
    base = run_folder(spark, "monthly_recaps")
    parsed.good.write.mode("overwrite").parquet(os.path.join(base, "recaps"))
    parsed.bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    counts = (parsed.headers.groupBy("file_name").agg(F.count(F.lit(1)).alias("header_lines")))
    counts.write.mode("overwrite").parquet(os.path.join(base, "header_counts"))
    return spark.read.parquet(os.path.join(base, "recaps"))


def clean_monthly_files(spark, folder):
    """Parse the recap files, clean them by the default rules and write a headered
    comma-separated file set plus a JSON cleaning report."""
    parsed = parsed_recaps(spark, folder)
    base = run_folder(spark, "clean_monthly_files")
    parsed.bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    data = parsed.good.select(*RECAP_COLUMNS)
    result = clean(data, RECAP_ROLES)
    result.df.write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(os.path.join(base, "cleaned_csv"))
    _write_json(spark, os.path.join(base, "cleaning_report"),
                {"metrics": result.metrics, "steps": result.steps,
                 "dropped_columns": result.dropped_columns})
    result.release()
    return spark.read.option("header", True).schema(result.df.schema) \
        .csv(os.path.join(base, "cleaned_csv"))


# ---------------------------------------------------------------- features

def one_hot(spark, folder):
    """The names of the true/false columns that hold for each report. The table with the columns
    themselves is written; a case-sensitive session can select all of them."""
    base = run_folder(spark, "one_hot")
    table = reports(spark, folder)
    texts = string_columns(table, REPORT_ROLES.keys)
    levels = FE.text_levels(table, texts)
    flags = FE.level_flags(levels)
    wide = reports(case_sensitive_session(spark), folder)
    wide.select("*", *[flag.alias(name) for name, flag in flags.items()]).write.parquet(os.path.join(base, "flags"))
    held = [F.when(flags[name], F.lit(name)) for name in sorted(flags)]
    return table.select("report_id", F.array_compact(F.array(*held)).cast("array<string>").alias("true_columns"))


# ---------------------------------------------------------------- cleaning of reports

def default_clean(spark, folder):
    return clean(reports(spark, folder), REPORT_ROLES,
                 consistency={"sums": SUM_RULES, "parts": PARTS_RULES})


def clean_reports(spark, folder):
    """Default cleaning; writes the cleaned table, the cleaning report with its step log
    and the consistency checks of the cleaned table."""
    result = default_clean(spark, folder)
    base = run_folder(spark, "clean_reports")
    result.df.write.mode("overwrite").parquet(os.path.join(base, "cleaned"))
    cleaned = spark.read.parquet(os.path.join(base, "cleaned"))
    P.consistency_checks(cleaned, COUNTS, SUM_RULES, PARTS_RULES) \
        .write.mode("overwrite").parquet(os.path.join(base, "consistency"))
    _write_json(spark, os.path.join(base, "cleaning_report"),
                {"metrics": result.metrics, "steps": result.steps,
                 "dropped_columns": result.dropped_columns})
    result.release()
    return cleaned


def cleaning_report(spark, folder):
    """Figures of the default cleaning run, one metric per row."""
    result = default_clean(spark, folder)
    report = result.report()
    result.release()
    return report


def _side_profile(df: DataFrame, measures) -> dict:
    fences = iqr_fences(df, [m for m in measures if m in df.columns])
    ncol = len(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(sum((F.count_if(missing(df, c)) for c in df.columns), F.lit(0)).alias("nulls"))
    for m in measures:
        v = col(m).cast("double")
        _, _, lo, hi = fences[m]
        aggs += [F.avg(v).alias(f"{m}_mean"), F.stddev_samp(v).alias(f"{m}_std"),
                 F.max(v).alias(f"{m}_max"),
                 (F.count_if((v < lo) | (v > hi)) if lo is not None else F.lit(0)).alias(f"{m}_out")]
    row = df.agg(*aggs).collect()[0]
    cells = row["rows"] * ncol
    out = {"rows": row["rows"], "columns": ncol, "null_cells": row["nulls"],
           "outliers": sum(row[f"{m}_out"] for m in measures),
           "completeness_pct": 100.0 * (cells - row["nulls"]) / cells if cells else None}
    for m in measures:
        out[f"{m}_mean"] = row[f"{m}_mean"]
        out[f"{m}_std"] = row[f"{m}_std"]
        out[f"{m}_max"] = row[f"{m}_max"]
    return out


def cleaning_comparison(spark, folder):
    """The report table before and after default cleaning, metric by metric."""
    before_df = reports(spark, folder)
    result = default_clean(spark, folder)
    before = _side_profile(before_df, MEASURES)
    after = _side_profile(result.df, MEASURES)
    rows = []
    for k in before:
        rows.append((k, _f(before[k]), _f(after[k])))
    for m in MEASURES:
        sb, sa = before[f"{m}_std"], after[f"{m}_std"]
        red = 100.0 * (sb - sa) / sb if sb else None
        rows.append((f"{m}_std_reduction", red, None))
    result.release()
    return spark.createDataFrame(rows, "metric string, before double, after double")


def _f(v):
    return None if v is None else float(v)


# ---------------------------------------------------------------- risk ranking

def district_risk_ranking(spark, folder, top: int = 20):
    """The reports with the highest risk score after cleaning, beside their district.

    Scores need whole-table moments, but the district means and case ranks are only
    looked up for the top rows, so the large side is never joined back. Repeated rows are removed
    once, and all steps read what that wrote.
    """
    df = reports(spark, folder).drop("notes")
    path = os.path.join(run_folder(spark, "district_risk_ranking"), "distinct")
    distinct = C.drop_duplicates(C.zero_fill(df, MEASURES)).select("report_id", "unit_id", "district", *COUNTS)
    distinct.write.parquet(path)
    df = C.cap_outliers(spark.read.schema(distinct.schema).parquet(path), MEASURES)
    scored = FE.risk_score(df, risk_components(df))
    top_rows = (scored.select("report_id", "unit_id", "district", "cases", "risk_score")
                      .orderBy(F.desc("risk_score"), F.asc("report_id")).limit(top))
    means = df.groupBy(F.col("district").alias("_d")).agg(F.avg("cases").alias("district_mean"))
    ranks = average_rank_pct(rank_table(value_counts(df, ["cases"]), ["column_name"])) \
        .select(F.col("value").alias("_v"), F.col("pct").alias("cases_percentile"))
    small = F.broadcast(top_rows)
    out = (means.join(small, small["district"].eqNullSafe(F.col("_d")), "right")
                .join(ranks, F.col("cases") == F.col("_v"), "left"))
    return out.select("report_id", "unit_id", "district", "cases", "risk_score", "district_mean",
                      F.coalesce(F.try_divide("cases", "district_mean"), F.lit(0.0))
                      .alias("cases_vs_district_mean"), "cases_percentile")
