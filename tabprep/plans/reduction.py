"""Reduction jobs over the village report table: feature matrix, principal components,
feature selection, k-means, samples, binning and the reduced views.

Features are the eleven count columns with nulls as 0; ``report_id`` identifies a row
(rows with the same id are copies, so which copy a sample takes does not matter). The
targets are cases, recovered and deaths; each is predicted from the other ten counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col
from tabprep.operators import binning as B
from tabprep.operators import clustering as K
from tabprep.operators import pca as PC
from tabprep.operators import sampling as SA
from tabprep.operators import selection as SE
from tabprep.plans.village import COUNTS, MEASURES, reports

TARGETS = list(MEASURES)
ID = ["report_id"]
RATIOS = (0.5, 0.7)
KS = (5, 10, 15, 20)


def features_of(target: str) -> list[str]:
    return [c for c in COUNTS if c != target]


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return PC.feature_matrix(reports(spark, folder), COUNTS, keep=ID, scaled=True)


# ---------------------------------------------------------------- principal components

def pca_summary(spark, folder):
    return PC.pca_summary(reports(spark, folder), COUNTS)


def pca_project(spark, folder):
    return PC.pca_project(reports(spark, folder), COUNTS, 0.95, keep=ID + TARGETS)


# ---------------------------------------------------------------- selection

def select_univariate(spark, folder):
    return SE.select_univariate(reports(spark, folder), TARGETS, features_of, k=10,
                                table_order=COUNTS)


# ---------------------------------------------------------------- k-means

def _kmeans(spark, folder, ks):
    df = reports(spark, folder)
    fm = PC.feature_matrix(df, COUNTS, keep=ID, scaled=True)
    return fm, K.fit_kmeans(fm, COUNTS, ks, n_init=10, seed=42, identity=ID)


def kmeans_assign(spark, folder):
    fm, runs = _kmeans(spark, folder, [10])
    return K.assign(fm, COUNTS, runs[10].centres, keep=ID)


def kmeans_sweep(spark, folder):
    fm, runs = _kmeans(spark, folder, KS)
    return K.sweep_table(fm, runs, fm.count())


def cluster_representatives(spark, folder):
    """The original report nearest each of the ten centres (then the smallest id)."""
    df = reports(spark, folder)
    fm, runs = _kmeans(spark, folder, [10])
    z = [f"__z_{c}" for c in COUNTS]
    scored = PC.feature_matrix(df, COUNTS, keep=df.columns, scaled=True, prefix="__z_")
    labelled = K.assign(scored, z, runs[10].centres, keep=df.columns)
    return K.representatives(df, labelled, "report_id")


# ---------------------------------------------------------------- samples

def sample_random(spark, folder):
    return SA.sample_random(reports(spark, folder), RATIOS, ID, seed=42)


def sample_stratified(spark, folder):
    return SA.sample_stratified(reports(spark, folder), "cases", RATIOS, ID, seed=42)


def sampling_report(spark, folder):
    return SA.sampling_sizes(reports(spark, folder), "cases", RATIOS)


# ---------------------------------------------------------------- binning

def continuous_columns(spark, folder):
    return B.continuous_columns(reports(spark, folder), COUNTS)


def bin_uniform(spark, folder):
    return B.discretize(reports(spark, folder), COUNTS, "uniform", 5, keep=ID)


def bin_quantile(spark, folder):
    return B.discretize(reports(spark, folder), COUNTS, "quantile", 5, keep=ID)


def bin_kmeans(spark, folder):
    return B.discretize(reports(spark, folder), COUNTS, "kmeans", 5, keep=ID)


def binning_sweep(spark, folder):
    return B.binning_sweep(reports(spark, folder), COUNTS)


# ---------------------------------------------------------------- views

def ml_ready_view(spark, folder):
    """Numeric columns that are neither identifiers nor keys, unscaled."""
    df = reports(spark, folder)
    return df.select(*[col(c) for c in COUNTS])
