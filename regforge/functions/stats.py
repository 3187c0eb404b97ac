"""Aggregate expressions with well-defined edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson r over rows where both values are non-NULL.

    Built from the regression sums so that a constant column gives NULL
    instead of an error under ANSI mode; fewer than two rows give NULL too.
    Callers turn NaN into NULL first.
    """
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), r)


def corrected_skewness(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from the population form ``g1``.

    ``g1 * sqrt(n (n - 1)) / (n - 2)``; NULL below three values and 0 for
    constant values.
    """
    return (F.when(n < 3, F.lit(None).cast("double"))
            .otherwise(F.coalesce(g1, F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected sample excess kurtosis from the population form ``g2``.

    ``((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))``; NULL below four values
    and 0 for constant values.
    """
    value = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(g2.isNull(), F.lit(0.0))
            .otherwise(value))
