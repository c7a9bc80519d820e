"""Column helpers: safe name quoting, type tests and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are never read as struct paths."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric columns in table order; booleans are not numeric."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def present(df: DataFrame, names) -> list[str]:
    have = set(df.columns)
    return [c for c in names if c in have]


def missing(df: DataFrame, name: str) -> Column:
    """True when a cell is missing: SQL null, or NaN in a float column."""
    dtype = df.schema[name].dataType
    c = col(name)
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double, with NaN turned into null so it cannot poison aggregates."""
    c = col(name).cast("double")
    if is_float(df.schema[name].dataType):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return c


def zero_filled(df: DataFrame, name: str) -> Column:
    return F.coalesce(as_double(df, name), F.lit(0.0))


def type_name(dtype: T.DataType) -> str:
    """Spark SQL type name in lower case (bigint, string, date, timestamp_ntz...)."""
    return dtype.simpleString().lower()
