"""Streaming jobs over the report table, each run to the end of the table's files.

Each call starts a new run folder below the session's shared folder, holding the
stream checkpoint and the target tables, and returns the target read back. Running the
lower-level ``run_upsert`` / ``run_quality`` again on the same folder resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.session import run_folder
from tabprep.sources.tables import table_path
from tabprep.streaming.reports import run_quality, run_upsert


def incremental_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current version per unit, district and day, kept by merging stream batches."""
    tables = run_upsert(spark, table_path(folder, "village_reports"),
                        run_folder(spark, "report_upsert"))
    return tables.current.read()


def stream_current_snapshot_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The current-version table kept by stream batches, after every month was rewritten into
    as few files as its size allows and what they replace was removed."""
    current = run_upsert(spark, table_path(folder, "village_reports"),
                         run_folder(spark, "compacted_reports")).current
    current.compact()
    current.remove_superseded()
    return current.read()


def stream_daily_province_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reports, cases and deaths per province over current versions, revised as
    corrections and late reports stream in."""
    tables = run_upsert(spark, table_path(folder, "village_reports"),
                        run_folder(spark, "province_totals"))
    return tables.totals.read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per load day over every streamed row, repeats included."""
    tables = run_quality(spark, table_path(folder, "village_reports"),
                         run_folder(spark, "quality_monitor"))
    return tables.quality.read()
