"""Current versions of revised daily reports and their monthly roll-up.

Reports are revised by later submissions for the same unit, district and day; the
latest load wins. The winner per key is a ``row_number() = 1`` window, which Spark plans
as a partial group limit before the shuffle, so at most one row per key and map task
crosses the network. Keys are small (one unit, district and day), so even a catch-all
unit that holds a tenth of all rows spreads over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import col
from tabprep.functions.joins import join_lookup
from tabprep.functions.ranks import average_rank_pct, rank_table


def normalized(c: Column) -> Column:
    """Text with surrounding white space removed, upper-cased (Unicode)."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def with_report_key(df: DataFrame, unit: str = "unit_id", district: str = "district") -> DataFrame:
    return df.select(normalized(col(unit)).alias("unit_key"),
                     normalized(col(district)).alias("district_key"), "*")


def current_versions(df: DataFrame, date: str = "report_date",
                     order=("loaded_at", "report_id")) -> DataFrame:
    """One row per (unit_key, district_key, date): the row with the latest ``order``.

    Output: the key columns, then every source column of the winning row unchanged.
    """
    keyed = with_report_key(df)
    w = Window.partitionBy("unit_key", "district_key", date).orderBy(
        *[F.col(c).desc() for c in order])
    rest = [c for c in df.columns if c != date]
    return (keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                 .select("unit_key", "district_key", col(date), *[col(c) for c in rest]))


def monthly_recap(current: DataFrame, counts, period: str = "period",
                  date: str = "report_date") -> DataFrame:
    """One row per (period, unit_key, district_key) of current versions: report days,
    summed counts (null only when all are null) and the names of the latest report."""
    latest = F.struct(col(date), F.col("loaded_at"), F.col("report_id"))
    names = F.max_by(F.struct("province", "city", "unit_name"), latest).alias("_names")
    out = (current.groupBy(col(period).alias(period), "unit_key", "district_key")
                  .agg(F.count(F.lit(1)).alias("report_days"), names,
                       *[F.sum(col(c)).alias(c) for c in counts]))
    return out.select(period, "unit_key", "district_key", "_names.province", "_names.city",
                      "_names.unit_name", F.col("report_days").cast("bigint").alias("report_days"),
                      *[F.col(c).cast("bigint").alias(c) for c in counts])


def percentile_within(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """``100 * average rank / non-null values`` of ``value`` within each ``group``."""
    vc = (df.where(col(value).isNotNull())
            .groupBy(col(group).alias(group), col(value).cast("double").alias("value"))
            .agg(F.count(F.lit(1)).alias("cnt")))
    rt = rank_table(vc, [group])
    pct = average_rank_pct(rt).select(F.col(group).alias("_g"), F.col("value").alias("_v"),
                                      F.col("pct").alias(out))
    cond = (col(group) == F.col("_g")) & (col(value).cast("double") == F.col("_v"))
    return join_lookup(df, pct, cond, "left").drop("_g", "_v")
