"""Cleaning: distinct rows, one row per key, NULL drops, fills and fences.

Steps that learn from data are split in two halves. The *fit* half runs a
few aggregates and returns plain values (a :class:`FillValues` or the fence
bounds); the *apply* half is a projection or filter built from column
expressions. The apply half is what training, batch scoring and streams
reuse, so statistics are learned once and never recomputed on new rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regforge.functions.columns import (
    field_type, is_fractional, is_integral, is_numeric, valid_number,
)
from regforge.operators.quantiles import discrete_quantiles

STATISTIC_STRATEGIES = ("mean", "median", "mode")


# --------------------------------------------------------------------------
# Distinct rows and one row per key
# --------------------------------------------------------------------------

def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over all columns (or ``subset``; empty means all).

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, and text
    compares byte for byte. Spark combines repeats inside each task before
    the shuffle.
    """
    if subset:
        return df.dropDuplicates(list(subset))
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One arbitrary row per key."""
    return df.dropDuplicates(list(keys))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple.

    ``max_by`` over a struct of the whole row is a hash aggregate with a
    map-side partial step, so a key holding a large share of the rows is
    reduced inside each task before anything is shuffled; a window would
    instead sort and hold the whole key in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_record_per_id(df: DataFrame, key: str = "id",
                         loaded_col: str = "loaded_at",
                         version_col: str = "record_version") -> DataFrame:
    """Per id, the most recently loaded version of a record.

    Ties on the load time go to the greater record version, so a corrected
    re-send replaces the original; event timestamps play no part.
    """
    return latest_by_key(df, [key], [loaded_col, version_col])


# --------------------------------------------------------------------------
# NULL drops and fills
# --------------------------------------------------------------------------

def drop_nulls(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is NULL. NaN is a value and stays.

    (``DataFrame.dropna`` would also drop NaN, so this is a plain filter,
    which Spark pushes into the Parquet scan.)
    """
    return df.filter(F.col(column).isNotNull())


@dataclass
class FillValues:
    """Fitted replacement values for NULLs, by column."""

    values: dict = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        return apply_fills(df, self.values)

    def to_json(self) -> dict:
        return dict(self.values)


def _fits(dtype: T.DataType, value) -> bool:
    if isinstance(value, bool):
        return isinstance(dtype, T.BooleanType)
    if isinstance(value, (int, float)):
        return is_numeric(dtype)
    if isinstance(value, str):
        return isinstance(dtype, T.StringType)
    return False


def apply_fills(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with the given values, keeping column order and types.

    A value whose type does not fit its column is ignored for that column;
    a NULL value leaves the column alone. NaN is not NULL and is kept (which
    ``DataFrame.fillna`` would not do for floating columns). Integer columns
    take a fractional value truncated toward zero.
    """
    exprs = {}
    for name, value in fills.items():
        if name not in df.columns or value is None:
            continue
        dtype = field_type(df, name)
        if not _fits(dtype, value):
            continue
        if is_integral(dtype) and isinstance(value, float):
            if math.isnan(value) or math.isinf(value):
                continue
            value = math.trunc(value)
        exprs[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    return df.withColumns(exprs) if exprs else df


def fit_means(df: DataFrame, columns: Iterable[str]) -> dict:
    """Mean of non-NULL, non-NaN values; truncated toward zero for integers."""
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[F.avg(valid_number(df, c)).alias(c) for c in columns]).first()
    out = {}
    for c in columns:
        mean = row[c]
        if mean is not None and is_integral(field_type(df, c)):
            mean = math.trunc(mean)
        out[c] = mean
    return out


def fit_medians(df: DataFrame, columns: Iterable[str]) -> dict:
    """Exact lower medians (observed values) in shared passes."""
    columns = list(columns)
    if not columns:
        return {}
    result = discrete_quantiles(df, {c: [0.5] for c in columns})
    return {c: result[c][0] for c in columns}


def fit_mode(df: DataFrame, column: str):
    """Most frequent non-NULL value; ties go to the smallest value.

    A grouped count (partial counts per task, one row per distinct value
    after the shuffle) followed by a top-1, so memory does not grow with the
    number of rows, and high-cardinality columns stay distributed.
    """
    col = F.col(column)
    if is_fractional(field_type(df, column)):
        base = df.filter(col.isNotNull() & ~F.isnan(col))
    else:
        base = df.filter(col.isNotNull())
    top = (base.groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("value")).limit(1).collect())
    return top[0]["value"] if top else None


def fit_modes(df: DataFrame, columns: Iterable[str]) -> dict:
    return {c: fit_mode(df, c) for c in columns}


def fit_fills(df: DataFrame, strategy: Mapping[str, str]) -> FillValues:
    """Fit mean, median and mode fills for several columns over one frame."""
    means = [c for c, s in strategy.items() if s == "mean"]
    medians = [c for c, s in strategy.items() if s == "median"]
    modes = [c for c, s in strategy.items() if s == "mode"]
    fitted = {}
    fitted.update(fit_means(df, means))
    fitted.update(fit_medians(df, medians))
    fitted.update(fit_modes(df, modes))
    return FillValues({c: fitted.get(c) for c in strategy if c in fitted})


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    return apply_fills(df, fit_means(df, [column]))


def impute_median(df: DataFrame, column: str) -> DataFrame:
    return apply_fills(df, fit_medians(df, [column]))


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    return apply_fills(df, {column: fit_mode(df, column)})


def impute_constant(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    return apply_fills(df, constants)


def impute_strategy(df: DataFrame, strategy: Mapping[str, object]) -> tuple[DataFrame, FillValues]:
    """Apply per-column strategies in order: drop, mean, median, mode or a constant.

    Each entry sees the output of the previous ones, so a drop changes the
    statistics fitted after it. Consecutive fills are fitted together over
    the same frame (a fill changes only its own column), which costs one
    round of aggregates per run of fills between drops.
    """
    fitted: dict = {}
    pending: dict[str, str] = {}

    def flush(frame: DataFrame) -> DataFrame:
        if not pending:
            return frame
        fills = fit_fills(frame, pending)
        fitted.update(fills.values)
        pending.clear()
        return fills.apply(frame)

    for column, how in strategy.items():
        if how == "drop":
            df = flush(df)
            df = drop_nulls(df, column)
        elif isinstance(how, str) and how in STATISTIC_STRATEGIES:
            pending[column] = how
        else:
            df = flush(df)
            df = apply_fills(df, {column: how})
            fitted[column] = how
    df = flush(df)
    return df, FillValues(fitted)


# --------------------------------------------------------------------------
# Interquartile fences
# --------------------------------------------------------------------------

def fit_iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> tuple | None:
    """``(Q1 - k*IQR, Q3 + k*IQR)`` from exact discrete quartiles."""
    q1, q3 = discrete_quantiles(df, {column: [0.25, 0.75]})[column]
    if q1 is None:
        return None
    q1, q3 = float(q1), float(q3)
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def within_bounds(df: DataFrame, column: str, bounds: tuple | None) -> DataFrame:
    """Keep rows inside closed bounds; NULLs in the column are dropped."""
    col = F.col(column)
    if bounds is None:
        return df.filter(F.lit(False))
    lo, hi = bounds
    return df.filter(col.isNotNull() & (col >= F.lit(lo)) & (col <= F.lit(hi)))


def remove_outliers_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                        method: str = "iqr") -> tuple[DataFrame, dict]:
    """Drop rows outside the interquartile fences, one column after another.

    Each column's quartiles come from the rows that survived the columns
    before it, so the columns stay sequential: one round of quantile passes
    per column. Methods other than ``iqr`` leave the frame unchanged.
    """
    bounds: dict = {}
    if method != "iqr":
        return df, bounds
    for column in columns:
        b = fit_iqr_bounds(df, column, k=k)
        bounds[column] = b
        df = within_bounds(df, column, b)
    return df, bounds
