"""Validation of report rows against the village gazetteer.

Catch-all units carry no village and no name checks, and they are the hot keys of the
report table (a tenth of all rows in one id), so they are split off before the join;
the join itself only sees village rows, whose keys spread evenly. The gazetteer grows
with the data, so it is broadcast only when its counted size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.joins import join_lookup
from tabprep.operators.current import normalized

#: Unit ids that stand for cases not placed in a village or residents of other areas.
CATCH_ALL_UNITS = ["UNASSIGNED", "OUTSIDE_AREA"]


def gazetteer(villages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Villages with normalised names and their province's name."""
    prov = provinces.select(F.col("province_code").alias("_pc"),
                            normalized(F.col("province")).alias("g_province"))
    return (villages.join(F.broadcast(prov), villages["province_code"] == F.col("_pc"), "left")
                    .select(normalized(F.col("unit_id")).alias("g_unit"),
                            normalized(F.col("unit_name")).alias("g_name"),
                            normalized(F.col("district")).alias("g_district"),
                            normalized(F.col("city")).alias("g_city"), "g_province"))


def report_issues(reports: DataFrame, villages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Reports with an ``issues`` array of codes (empty for a clean report)."""
    keyed = reports.withColumn("unit_key", normalized(F.col("unit_id")))
    catch_all = F.col("unit_key").isin(CATCH_ALL_UNITS)
    padded = F.col("unit_id") != F.regexp_replace(F.col("unit_id"), r"^\s+|\s+$", "")

    def codes(conds):
        return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in conds]),
                        lambda x: x.isNotNull())

    special = keyed.where(catch_all).withColumn("issues", codes([("padded_id", padded)]))
    units = keyed.where(~catch_all)
    gaz = gazetteer(villages, provinces)
    joined = join_lookup(units, gaz, F.col("unit_key") == F.col("g_unit"), "left")

    def differs(value, ref):
        return F.col("g_unit").isNotNull() & (F.col(value).isNull()
                                              | (normalized(F.col(value)) != F.col(ref)))

    found = F.col("g_unit").isNotNull()
    checked = joined.withColumn("issues", codes([
        ("padded_id", padded),
        ("unknown_unit", ~found),
        ("name_mismatch", differs("unit_name", "g_name")),
        ("district_mismatch", differs("district", "g_district")),
        ("city_mismatch", differs("city", "g_city")),
        ("province_mismatch", found & (normalized(F.col("province")) != F.col("g_province"))),
    ])).drop("g_unit", "g_name", "g_district", "g_city", "g_province")
    return reduce(DataFrame.unionByName, [special, checked])


def issue_rows(checked: DataFrame) -> DataFrame:
    """One row per (report_id, issue); copies of a submission count once."""
    return (checked.select("report_id", F.explode("issues").alias("issue"), "unit_id", "unit_key")
                   .dropDuplicates(["report_id", "issue"]))
