"""Capping and scaling fitted on some rows, saved, and applied to others.

New rows are judged by what earlier rows looked like, so no new row changes the fit or the
result of another one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col
from tabprep.operators.cleaning import Fences, fit_fences, zero_fill
from tabprep.operators.features import population_moments, zscore

SCHEMA = "column_name string, low double, high double, mean double, deviation double"


@dataclass(frozen=True)
class ColumnFit:
    """Fences (null for a column that is not capped), mean and population deviation."""
    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class FittedScaling:
    columns: dict[str, ColumnFit]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fit as a small table; an existing one is not overwritten."""
        rows = [(name, fit.low, fit.high, fit.mean, fit.deviation) for name, fit in self.columns.items()]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedScaling:
        return cls({row.column_name: ColumnFit(*row[1:]) for row in spark.read.schema(SCHEMA).parquet(path).collect()})

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the fitted columns filled with 0, capped and scaled; 0 for a constant one.

        A fitted column that ``df`` lacks raises; other columns stay as they are.
        """
        fences = Fences({name: (None, None, fit.low, fit.high) for name, fit in self.columns.items()})
        capped = fences.transform(zero_fill(df, self.columns))
        return capped.withColumns({name: zscore(col(name), fit.mean, fit.deviation)
                                   for name, fit in self.columns.items()})


def fit_scaling(df: DataFrame, columns: list[str], capped: list[str], k: float = 1.5) -> FittedScaling:
    """Fences of the ``capped`` columns, then mean and deviation of all ``columns`` within them.

    Nulls count as 0. Without rows nothing is capped or scaled.
    """
    filled = zero_fill(df.select(*map(col, columns)), columns)
    fences = fit_fences(filled, capped, k)
    inside = fences.transform(filled)
    moments = population_moments(inside, {name: col(name).cast("double") for name in columns})
    return FittedScaling({name: ColumnFit(*fences.bounds.get(name, (None,) * 4)[2:], *moments[name])
                          for name in columns})
