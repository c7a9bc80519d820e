"""Jobs over the village case report tables.

Each function takes a session and the folder that holds the tables and returns a
DataFrame; the generic operators do the work, with the roles of the report table:
``report_id`` identifies a submission; ``period``, ``unit_id``, ``unit_name`` and
``district`` are keys; ``cases``, ``recovered`` and ``deaths`` are the measures and targets;
``district`` is the group; ``province`` and ``city`` are categories.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col
from tabprep.operators import cleaning as C
from tabprep.operators import features as FE
from tabprep.operators import profile as P
from tabprep.operators import stats as S
from tabprep.roles import COUNT_COLUMNS, REPORT_ROLES
from tabprep.session import run_folder
from tabprep.sources.tables import read_table

COUNTS = list(COUNT_COLUMNS)
MEASURES = list(REPORT_ROLES.measures)
PROTECTED = list(REPORT_ROLES.protected)
REPORT_KEY = ["unit_id", "district", "report_date"]
TEXT_COLUMNS = ["unit_id", "province", "city", "district", "unit_name", "notes", "source_file"]
COUNT_GROUPS = {
    "monitoring": ["watched", "watched_open", "watched_closed"],
    "suspected": ["suspected", "suspected_treated", "suspected_discharged"],
    "confirmed": ["cases", "in_care", "recovered", "deaths", "isolated"],
}
SUM_RULES = [
    ("watched_sum", "watched", ["watched_open", "watched_closed"]),
    ("suspected_sum", "suspected", ["suspected_treated", "suspected_discharged"]),
]
PARTS_RULES = [("cases_parts", "cases", ["in_care", "recovered", "deaths", "isolated"])]


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "village_reports")


# ------------------------------------------------------------------ profiling

def table_info(spark, folder):
    return P.table_info(reports(spark, folder))


def missing_summary(spark, folder):
    return P.missing_summary(reports(spark, folder))


def missing_per_row(spark, folder):
    return P.missing_per_row(reports(spark, folder))


def completeness_score(spark, folder):
    return P.completeness_score(reports(spark, folder))


def describe_numeric(spark, folder):
    return P.describe_numeric(reports(spark, folder), COUNTS)


def describe_categorical(spark, folder):
    return P.describe_categorical(reports(spark, folder), TEXT_COLUMNS)


def duplicate_summary(spark, folder):
    return P.duplicate_summary(reports(spark, folder), REPORT_KEY)


def integrity_flags(spark, folder):
    return P.integrity_flags(reports(spark, folder), MEASURES)


def consistency_checks(spark, folder):
    return P.consistency_checks(reports(spark, folder), COUNTS, SUM_RULES, PARTS_RULES)


def outlier_summary(spark, folder):
    return P.outlier_summary(reports(spark, folder), MEASURES)


def boxplot_stats(spark, folder):
    return P.boxplot_stats(reports(spark, folder), MEASURES)


def load_profile(spark, folder):
    """Profile of every column; the table's size, repeated rows and keys, and integrity flags
    are written beside it."""
    base = run_folder(spark, "load_profile")
    for job in (table_info, duplicate_summary):
        job(spark, folder).write.parquet(os.path.join(base, job.__name__))
    summary = spark.read.parquet(os.path.join(base, "duplicate_summary"))
    P.integrity_flags(reports(spark, folder), MEASURES, summary).write.parquet(os.path.join(base, "integrity_flags"))
    profile = P.column_profile(reports(spark, folder))
    profile.write.parquet(os.path.join(base, "columns"))
    return spark.read.schema(profile.schema).parquet(os.path.join(base, "columns"))


def preview_rows(spark, folder):
    return P.preview(reports(spark, folder), "report_id", 5)


def null_mask(spark, folder):
    df = reports(spark, folder)
    return P.null_mask(df, keep=["report_id"])


def approx_outlier_fences(spark, folder):
    return P.approx_outlier_fences(reports(spark, folder), MEASURES)


def approx_distinct_profile(spark, folder):
    return P.approx_distinct_profile(reports(spark, folder))


# ------------------------------------------------------------------ cleaning

def drop_empty_columns(spark, folder):
    return C.drop_empty_columns(reports(spark, folder), also=REPORT_ROLES.notes)


def fill_auto(spark, folder):
    return C.fill_auto(reports(spark, folder), MEASURES, PROTECTED)


def drop_null_rows(spark, folder):
    return C.drop_null_rows(reports(spark, folder))


def fill_zero(spark, folder):
    return C.fill_zero(reports(spark, folder))


def fill_median_mode(spark, folder):
    return C.fill_median_mode(reports(spark, folder), numeric=COUNTS)


def outlier_rows(spark, folder):
    return C.outlier_rows(reports(spark, folder), "cases")


def cap_outliers(spark, folder):
    return C.cap_outliers(reports(spark, folder), MEASURES)


def remove_outliers(spark, folder):
    return C.remove_outliers(reports(spark, folder), MEASURES)


def log_outliers(spark, folder):
    return C.log_outliers(reports(spark, folder), MEASURES)


def drop_duplicates(spark, folder):
    return C.drop_duplicates(reports(spark, folder))


def drop_low_variance(spark, folder):
    return C.variance_decisions(reports(spark, folder), ["report_id", "period"] + COUNTS)


# ------------------------------------------------------------------ statistics

def correlation_matrix(spark, folder):
    return S.correlation_matrix(reports(spark, folder), COUNTS)


def correlation_pairs(spark, folder):
    return S.correlation_pairs(reports(spark, folder), COUNTS)


def correlation_blocks(spark, folder):
    return S.correlation_blocks(reports(spark, folder), COUNT_GROUPS)


def significant_correlations(spark, folder):
    return S.significant_correlations(reports(spark, folder), COUNTS, threshold=0.3)


def covariance_matrix(spark, folder):
    return S.covariance_matrix(reports(spark, folder), COUNTS)


def covariance_pairs(spark, folder):
    return S.covariance_pairs(reports(spark, folder), COUNTS)


def variance_ranking(spark, folder):
    return S.variance_ranking(reports(spark, folder), COUNTS)


def eigen_spectrum(spark, folder):
    return S.eigen_spectrum(reports(spark, folder), COUNTS)


def redundant_features(spark, folder):
    return S.redundant_features(reports(spark, folder), COUNTS)


# ------------------------------------------------------------------ features

def group_stats(spark, folder):
    return FE.group_stats(reports(spark, folder), "district", "cases")


def attach_group_stats(spark, folder):
    return FE.attach_group_stats(reports(spark, folder), "district", "cases")


def ratio_to_group_mean(spark, folder):
    df = FE.ratio_to_group_mean(reports(spark, folder), "district", "cases")
    return df.select("report_id", "district", "cases", "cases_vs_district_mean")


def duplicate_rows(spark, folder):
    return FE.duplicate_rows(reports(spark, folder), REPORT_KEY)


def percentile_rank(spark, folder):
    df = reports(spark, folder).select("report_id", *MEASURES)
    return FE.percentile_rank(df, MEASURES).select(
        "report_id", *[f"{c}_percentile" for c in MEASURES])


def rate_features(spark, folder):
    df = FE.rate_features(reports(spark, folder),
                          {"recovery_rate": ("recovered", "cases"),
                           "mortality_rate": ("deaths", "cases")},
                          {"total_cases": "cases", "active_cases": "in_care"})
    return df.select("report_id", "total_cases", "recovery_rate", "mortality_rate", "active_cases")


def risk_components(df: DataFrame) -> dict:
    return {"cases": col("cases"),
            "mortality_rate": FE.safe_rate(col("deaths"), col("cases")),
            "in_care": col("in_care")}


def risk_score(spark, folder):
    df = reports(spark, folder)
    return FE.risk_score(df, risk_components(df)).select("report_id", "risk_score")


def burden_index(spark, folder):
    df = FE.burden_index(reports(spark, folder), "cases", "deaths", "recovered")
    return df.select("report_id", "burden")


def standardize(spark, folder):
    df = reports(spark, folder).select("report_id", *COUNTS)
    return FE.standardize(df, COUNTS)


def label_encode(spark, folder):
    df = reports(spark, folder).select("report_id", "province", "city")
    return FE.label_encode(df, REPORT_ROLES.categories).select(
        "report_id", "province", "city",
        F.col("province_encoded").cast("int").alias("province_encoded"),
        F.col("city_encoded").cast("int").alias("city_encoded"))
