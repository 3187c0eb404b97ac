"""Type tests and value cleaning for columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    """Every numerical Spark type, decimal and bigint included."""
    return isinstance(dtype, T.NumericType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, FRACTIONAL_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Numerical columns of ``df`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in skip]


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def valid_number(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN turned into NULL.

    Statistics skip NULL and NaN alike: one NaN would otherwise make a mean,
    a deviation or a correlation NaN.
    """
    col = F.col(name)
    if is_fractional(field_type(df, name)):
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")


def valid_value(df: DataFrame, name: str) -> Column:
    """The column in its own type with NaN turned into NULL."""
    col = F.col(name)
    if is_fractional(field_type(df, name)):
        return F.when(~F.isnan(col), col)
    return col
