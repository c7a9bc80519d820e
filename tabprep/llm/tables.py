"""Shared helpers: text columns with defined nulls, and tables written between phases."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import run_folder


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def let(value: Column, body) -> Column:
    """``body`` applied to ``value`` evaluated once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


class Phases:
    """Tables that one run of a job writes under the cluster's shared folder.

    A phase that later steps read more than once is written and read back, so a lost
    executor repeats at most that phase.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))


def numbered(docs: DataFrame, phases: Phases) -> DataFrame:
    """``row_id, doc`` for every row, written, so that a row keeps its number.

    Ids may be null or repeat with other texts; the number tells such rows apart. The caller's
    columns travel in one struct, so their names clash with none of an operator's own.
    """
    return phases.keep(docs.select(F.monotonically_increasing_id().alias("row_id"),
                                   F.struct(*docs.columns).alias("doc")), "rows")
