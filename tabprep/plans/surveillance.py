"""Jobs for people who watch the case reports: gaps, trends, area totals, revisions, and the
reconciliation of monthly recap files with the daily reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators import cleaning as C
from tabprep.operators.current import normalized, with_report_key
from tabprep.operators.gazetteer import gazetteer
from tabprep.plans.village import MEASURES, reports
from tabprep.plans.village_jobs import current_reports, parsed_recaps
from tabprep.session import run_folder
from tabprep.sources.recap_files import RECAP_COLUMNS
from tabprep.sources.tables import read_table

REPORT_KEYS = ["unit_key", "district_key", "report_date"]


def _month(day: Column) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("bigint")


def unit_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per gazetteer unit and month, the report days without a report of the unit.

    A report day is one on which any unit reported. The only values that reach every unit are
    the report days themselves, whose number is bounded by the calendar. Units that never
    reported miss every day; without reports at all there are no months and no rows.
    """
    daily = reports(spark, folder).select(
        normalized(F.col("unit_id")).alias("unit_key"), "report_date").distinct()
    days = daily.agg(F.array_sort(F.collect_set("report_date"))).scalar()
    reported = daily.groupBy("unit_key").agg(F.array_sort(F.collect_set("report_date")).alias("own"))
    units = read_table(spark, folder, "villages").select("unit_id").distinct().withColumn(
        "unit_key", normalized(F.col("unit_id")))
    months = units.join(reported, "unit_key", "left").select(
        "unit_id", F.coalesce("own", F.array().cast("array<date>")).alias("own"),
        days.alias("days")).select("*", F.explode(F.array_distinct(
            F.transform("days", _month))).alias("period"))
    period = F.col("period")
    months = months.select(
        "period", "unit_id", "own", "days",
        F.filter("days", lambda day: _month(day) == period).alias("expected"),
        F.array_max(F.filter("own", lambda day: _month(day) <= period)).alias("last"))
    missing = F.array_except("expected", "own")
    silent = F.filter("days", lambda day: (_month(day) <= F.col("period")) & (
        F.col("last").isNull() | (day > F.col("last"))))
    return months.select(
        "period", "unit_id", F.size("expected").cast("bigint").alias("expected_days"),
        F.size(missing).cast("bigint").alias("missing_days"), missing.alias("missing_dates"),
        F.size(silent).cast("bigint").alias("silent_days"),
        (~F.exists("own", lambda day: _month(day) >= F.col("period"))).alias("stopped"))


def area_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of the current reports for all areas, provinces, cities and districts.

    The gazetteer places a unit; the names in a report count only for units it lacks. Reports
    are summed per unit and month before the gazetteer is joined.
    """
    own = ["province", "city", "district"]
    current = current_reports(spark, folder)
    sums = current.groupBy("period", "unit_key", *[normalized(F.col(c)).alias(c) for c in own]).agg(
        F.count("*").alias("reports"), *[F.sum(c).alias(c) for c in MEASURES])
    places = gazetteer(read_table(spark, folder, "villages"), read_table(spark, folder, "provinces"))
    placed = sums.join(places, F.col("unit_key") == F.col("g_unit"), "left").select(
        "period", "reports", *MEASURES,
        *[F.when(F.col("g_unit").isNotNull(), F.col(f"g_{c}")).otherwise(F.col(c)).alias(c)
          for c in own])
    totals = placed.rollup("period", *own).agg(
        F.grouping_id().alias("rolled"), F.sum("reports").alias("reports"),
        *[F.sum(c).alias(c) for c in MEASURES])
    # One bit for each of the four grouping columns that a row sums over.
    level = (F.when(F.col("rolled") == 0b0111, "all").when(F.col("rolled") == 0b0011, "province")
             .when(F.col("rolled") == 0b0001, "city").when(F.col("rolled") == 0, "district"))
    return totals.withColumn("level", level).where("level IS NOT NULL").select(
        "period", "level", *own, "reports", "cases", "recovered", "deaths")


def district_case_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of each district over seven days, and their change against the seven days before.

    Reports are summed per district and day first, so a window partition holds one row per day.
    """
    daily = current_reports(spark, folder).groupBy("district_key", "report_date").agg(
        F.sum("cases").alias("cases"))
    by_day = Window.partitionBy("district_key").orderBy(F.unix_date("report_date"))
    now, before = F.col("cases_7d"), F.col("previous_7d")
    return daily.select(
        "district_key", "report_date",
        F.sum("cases").over(by_day.rangeBetween(-6, 0)).alias("cases_7d"),
        F.sum("cases").over(by_day.rangeBetween(-13, -7)).alias("previous_7d")).withColumn(
        "change_pct", F.when(before > 0, F.lit(100.0) * (now - before) / before))


def report_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every daily report with the time it was valid, as a written table.

    Exact repeats of a row are one version; versions follow load time, then report id.
    """
    versions = C.drop_duplicates(with_report_key(reports(spark, folder)), by=REPORT_KEYS)
    in_order = Window.partitionBy(*REPORT_KEYS).orderBy("loaded_at", "report_id")
    following = F.lead("report_id").over(in_order)
    history = versions.select(
        "report_id", *REPORT_KEYS, F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"),
        following.isNull().alias("is_current"), "cases", "recovered", "deaths",
        (F.col("cases") - F.lag("cases").over(in_order)).alias("cases_change"))
    out = os.path.join(run_folder(spark, "report_history"), "history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def recap_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per unit and district in the recap files beside those of the daily reports.

    Lines that one file repeats count once; lines without period, unit or district are left out.
    """
    keys = ["period", "unit_key", "district_key"]

    def totals(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.lit(True).alias(side), *[
            F.sum(c).alias(f"{side}_{c}") for c in MEASURES])

    lines = parsed_recaps(spark, folder).good.select("file_name", *RECAP_COLUMNS).distinct().dropna(
        subset=["period", "unit_id", "district"])
    both = totals(with_report_key(lines), "recap").join(
        totals(current_reports(spark, folder), "reports"), keys, "full")
    agree = F.lit(True)
    for c in MEASURES:
        agree &= F.col(f"recap_{c}").eqNullSafe(F.col(f"reports_{c}"))
    status = (F.when(F.col("reports").isNull(), "recap_only").when(F.col("recap").isNull(), "reports_only")
              .when(agree, "equal").otherwise("different"))
    return both.select(*keys, status.alias("status"), *[
        f"{side}_{c}" for c in ("cases", "recovered", "deaths") for side in ("recap", "reports")])
