"""Streaming jobs over the report table: a keyed current-version table kept up to date
batch by batch, daily province totals derived from it, and a data-quality monitor.

The report table is read with ``readStream`` and its declared schema, so new files that
land in its folder are picked up in order. Every job runs with a checkpoint folder
below the session's shared folder; stopping and starting it again with the same
checkpoint and target resumes where it stopped. Results go to ``SlicedTable`` targets
sliced by calendar month: current versions are appended and merged when read or compacted,
totals are replaced for the months that a batch touches.

Laws the jobs keep: the final tables equal the same rule applied to the whole table at
once, whatever the batch boundaries, and a restart neither loses nor double counts a
batch (the sink skips a batch it already committed).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import col
from tabprep.operators.cleaning import dealt
from tabprep.operators.current import normalized, with_report_key
from tabprep.roles import COUNT_COLUMNS
from tabprep.streaming.sliced_table import SlicedTable, latest_per_key, month_of, touched_slices

REPORT_KEY = ["unit_key", "district_key", "report_date"]
VERSION_ORDER = ["loaded_at", "report_id"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("province_key", T.StringType()),
    T.StructField("reports", T.LongType()), T.StructField("cases", T.LongType()),
    T.StructField("deaths", T.LongType())])

QUALITY_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("null_measure_rows", T.LongType()),
    T.StructField("negative_rows", T.LongType()),
    T.StructField("broken_sum_rows", T.LongType())])

#: Count rules: total = sum of parts, judged only when every operand is present.
SUM_RULES = [
    ("watched", ["watched_open", "watched_closed"]),
    ("suspected", ["suspected_treated", "suspected_discharged"]),
    ("cases", ["in_care", "recovered", "deaths", "isolated"]),
]
NULL_WATCHED = ["cases", "recovered", "deaths"]


def source_schema(spark: SparkSession, path: str) -> T.StructType:
    """The declared schema of the table (from its file footers only)."""
    return spark.read.parquet(path).schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """The table as a stream of its files. A table stored as one file is watched through
    its folder, filtered to that file name."""
    reader = spark.readStream.schema(source_schema(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def current_schema(schema: T.StructType) -> T.StructType:
    """Schema of the current-version table: the two keys, report_date, the rest."""
    rest = [f for f in schema.fields if f.name != "report_date"]
    date = next(f for f in schema.fields if f.name == "report_date")
    return T.StructType([T.StructField("unit_key", T.StringType()),
                         T.StructField("district_key", T.StringType()), date, *rest])


def _keyed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return with_report_key(df).select(*[col(f.name) for f in schema.fields])


def province_totals(current: DataFrame) -> DataFrame:
    """Daily totals per province of current versions: reports, summed cases and deaths."""
    return (current.groupBy("report_date", normalized(F.col("province")).alias("province_key"))
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.sum("cases").cast("bigint").alias("cases"),
                        F.sum("deaths").cast("bigint").alias("deaths")))


def quality_flags(df: DataFrame) -> DataFrame:
    """Per-row quality indicators of raw report rows, by calendar day of their load."""
    load_date = F.to_date(F.col("loaded_at"))
    late = F.datediff(load_date, F.col("report_date")) > 1
    null_measure = F.greatest(*[F.col(c).isNull() for c in NULL_WATCHED])
    negative = F.coalesce(F.greatest(*[F.col(c) < 0 for c in COUNT_COLUMNS]), F.lit(False))
    broken = F.lit(False)
    for total, parts in SUM_RULES:
        operands = [total, *parts]
        present = F.greatest(*[F.col(c).isNull() for c in operands]) == F.lit(False)
        differs = F.col(total) != sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
        broken = broken | (present & differs)
    return df.select(load_date.alias("load_date"), late.alias("late"),
                     null_measure.alias("null_measure"), negative.alias("negative"),
                     F.coalesce(broken, F.lit(False)).alias("broken"))


def quality_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late")).alias("late_rows"),
        F.count_if(F.col("null_measure")).alias("null_measure_rows"),
        F.count_if(F.col("negative")).alias("negative_rows"),
        F.count_if(F.col("broken")).alias("broken_sum_rows"))


class ReportTables:
    """The targets of the report streams below one root folder.

    With ``compact_every`` current versions are compacted after every so many batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 compact_every: int | None = None):
        self.spark = spark
        self.root = root
        self.compact_every = compact_every
        self.current = SlicedTable(spark, os.path.join(root, "current"),
                                   current_schema(schema), month_of("report_date"),
                                   REPORT_KEY, VERSION_ORDER)
        self.totals = SlicedTable(spark, os.path.join(root, "province_totals"),
                                  TOTALS_SCHEMA, month_of("report_date"))
        self.quality = SlicedTable(spark, os.path.join(root, "quality"),
                                   QUALITY_SCHEMA, month_of("load_date"))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw rows into the current-version table, then refresh the
        province totals of the months it touched."""
        rows = dealt(_keyed(batch, self.current.schema), REPORT_KEY)
        incoming = latest_per_key(rows, REPORT_KEY, VERSION_ORDER)
        self.current.append(batch_id, incoming)
        months = touched_slices(batch, self.current.slice_of)
        self.totals.commit(batch_id, province_totals(self.current.read(months)), months)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.current.compact()
            self.current.remove_superseded()

    def update_quality(self, updated: DataFrame, batch_id: int) -> None:
        """Store the running counts of the load days a batch changed."""
        updated = updated.persist()
        try:
            months = touched_slices(updated, self.quality.slice_of)
            if not months:
                return
            old = self.quality.read(months).join(updated.select("load_date"), "load_date",
                                                 "left_anti")
            self.quality.commit(batch_id, old.unionByName(updated), months)
        finally:
            updated.unpersist()


def run_upsert(spark: SparkSession, source: str, root: str,
               max_files_per_trigger: int | None = None,
               compact_every: int | None = None) -> ReportTables:
    """Read ``source`` as a stream until its files are consumed, upserting every batch."""
    tables = ReportTables(spark, root, source_schema(spark, source), compact_every)
    query = (report_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(tables.upsert)
             .option("checkpointLocation", os.path.join(root, "_checkpoint_upsert"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def run_quality(spark: SparkSession, source: str, root: str,
                max_files_per_trigger: int | None = None) -> ReportTables:
    """Running quality counts per load day: a stateful streaming aggregation whose changed
    rows are written to the quality table each batch."""
    tables = ReportTables(spark, root, source_schema(spark, source))
    counts = quality_counts(quality_flags(report_stream(spark, source, max_files_per_trigger)))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(tables.update_quality)
             .option("checkpointLocation", os.path.join(root, "_checkpoint_quality"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables
