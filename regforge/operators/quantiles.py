"""Exact discrete quantiles by counting, without sorting a column.

The discrete ``p``-quantile of a column is the smallest value ``v`` such that
at least ``p * n`` of its ``n`` non-NULL, non-NaN values are ``<= v``; with
``p = 0.5`` it is the lower median. It is always an observed value.

Every pass deals the values between the bounds known so far into equal steps
and counts each step. The step that holds the wanted rank gives closer bounds,
its own least and greatest value, until both are the same. All quantiles of all
columns share the passes, usually three or four. A pass keeps at most ``steps``
counters per quantile, the driver receives one of them, and no value leaves its
task uncounted, so ties and skew cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regforge.functions.columns import field_type, is_integral, valid_value

STEPS = 1 << 16
_GREATEST = 1.7976931348623157e308


@dataclass
class _Search:
    """A rank to find among the values of a column from ``low`` to ``high``."""

    column: str
    rank: int
    low: float | int
    high: float | int

    @property
    def span(self) -> tuple:
        return self.column, self.low, self.high


def target_rank(p: float, n: int) -> int:
    """1-based rank of the discrete p-quantile among n sorted values."""
    frac = Fraction(p).limit_denominator(10 ** 9)
    return max(1, math.ceil(frac * n))


def _as_number(df: DataFrame, name: str) -> tuple[Column, Callable]:
    """The column as bigint or double, and the way back to its own type.

    Decimals of more than 18 digits are compared as doubles.
    """
    kind, value = field_type(df, name), valid_value(df, name)
    if is_integral(kind):
        return value.cast("bigint"), int
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (value * 10 ** kind.scale).cast("bigint"), lambda v: Decimal(v).scaleb(-kind.scale)
    back = (lambda v: Decimal(repr(v))) if isinstance(kind, T.DecimalType) else float
    return value.cast("double"), back


def _step(value: Column, low: float | int, high: float | int, steps: int) -> Column:
    """Number of the step that a value between the bounds falls in; never falls as values rise."""
    if isinstance(low, int):
        width = -(-(high - low + 1) // steps)
        return F.floor(value / width).cast("bigint") if width > 1 else value
    least, most = max(low, -_GREATEST), min(high, _GREATEST)
    half = 0.5 if math.isinf(most - least) else 1.0
    place = (value * half - least * half) / (most * half - least * half) * steps if most > least else F.lit(0.0)
    return (F.when(value == math.inf, steps + 1).when(value == -math.inf, -1)
            .otherwise(F.floor(place)).cast("bigint"))


def _counters(df: DataFrame, numbers: Mapping[str, Column], spans: list[tuple], steps: int) -> DataFrame:
    """Per span and step: rows there and in earlier steps, and the least and greatest value."""
    entries = []
    for k, (column, low, high) in enumerate(spans):
        value, whole = numbers[column], isinstance(low, int)
        entries.append(F.when(value.between(low, high), F.struct(
            F.lit(k).alias("span"), _step(value, low, high, steps).alias("step"),
            (value if whole else F.lit(None).cast("bigint")).alias("whole"),
            (F.lit(None).cast("double") if whole else value).alias("real"))))
    rows = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")
    counted = rows.groupBy("span", "step").agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{name}_{c}") for name, f in (("low", F.min), ("high", F.max))
                                           for c in ("whole", "real")])
    earlier = Window.partitionBy("span").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def discrete_quantiles(df: DataFrame, targets: Mapping[str, Sequence[float]],
                       steps: int = STEPS) -> dict[str, list]:
    """Exact discrete quantiles for several columns in shared passes.

    ``targets`` maps a column to its probabilities. Returns, per column, the
    quantile values in the order asked (``None`` for a column without values).
    """
    if not targets:
        return {}
    numbers, back = {}, {}
    for c in targets:
        numbers[c], back[c] = _as_number(df, c)
    first = df.agg(*[f(numbers[c]).alias(f"{name}{k}") for k, c in enumerate(targets)
                     for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    searches = {c: [_Search(c, target_rank(p, first[f"n{k}"]), first[f"low{k}"], first[f"high{k}"]) for p in targets[c]]
                for k, c in enumerate(targets)}

    while searching := [s for found in searches.values() for s in found if s.low != s.high]:
        spans = list(dict.fromkeys(s.span for s in searching))
        wanted = [(F.col("span") == spans.index(s.span)) & (F.col("before") < s.rank)
                  & (F.col("before") + F.col("rows") >= s.rank) for s in searching]
        hits = _counters(df, numbers, spans, steps).where(reduce(or_, wanted)).collect()
        for s in searching:
            hit = next(h for h in hits if h.span == spans.index(s.span) and h.before < s.rank <= h.before + h["rows"])
            kind = "whole" if isinstance(s.low, int) else "real"
            s.rank, s.low, s.high = s.rank - hit.before, hit[f"low_{kind}"], hit[f"high_{kind}"]
    return {c: [None if s.low is None else back[c](s.low) for s in found] for c, found in searches.items()}


def lower_median(df: DataFrame, column: str):
    """Exact lower median of one column (an observed value)."""
    return discrete_quantiles(df, {column: [0.5]})[column][0]
