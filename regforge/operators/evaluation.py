"""Accuracy metrics, residual moments, grades and metric drift.

All of them are single aggregates over a scored table (``label`` and
``prediction`` columns), optionally grouped, so they run where the scored
rows are and return a handful of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regforge.functions.stats import corrected_kurtosis, corrected_skewness

METRIC_COLUMNS = ("n", "mse", "rmse", "mae", "r2", "mape", "zero_labels")
DRIFT_METRICS = ("mse", "r2", "mae")


def _labelled(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def metric_aggregates(label: str = "label", prediction: str = "prediction") -> dict[str, Column]:
    """Aggregates for ``n, mse, rmse, mae, r2, mape, zero_labels``.

    Rows where the label or the prediction is NULL take no part, so the
    aggregates also serve frames whose unlabelled rows are masked to NULL
    (several groups of a table measured in one pass).

    ``r2 = 1 - mse / var_pop(label)`` (NULL when the labels are constant);
    ``mape`` averages ``|e / label|`` over non-zero labels only and is NULL
    when there are none; ``zero_labels`` says how many were left out.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    mse = F.avg(e * e)
    var = F.var_pop(y)
    return {
        "n": F.count(e),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(e)),
        "r2": F.when(var > 0, 1 - mse / var),
        "mape": F.avg(F.when(y != 0, F.abs(e / y))) * 100,
        "zero_labels": F.count_if(y == 0).cast("bigint"),
    }


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       group_by: Sequence[str] = ()) -> DataFrame:
    """Error metrics of predictions against labels (rows with both present)."""
    scored = _labelled(df, label, prediction)
    aggs = [c.alias(k) for k, c in metric_aggregates(label, prediction).items()]
    if group_by:
        return scored.groupBy(*group_by).agg(*aggs)
    return scored.agg(*aggs)


def residual_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Residual ``mean``, population ``std``, corrected ``skewness`` and ``kurtosis``."""
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    n = F.count(e)
    return [
        n.alias("n"),
        F.avg(e).alias("mean"),
        F.stddev_pop(e).alias("std"),
        corrected_skewness(F.skewness(e), n.cast("double")).alias("skewness"),
        corrected_kurtosis(F.kurtosis(e), n.cast("double")).alias("kurtosis"),
    ]


def residual_stats(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   group_by: Sequence[str] = ()) -> DataFrame:
    scored = _labelled(df, label, prediction)
    aggs = residual_aggregates(label, prediction)
    if group_by:
        return scored.groupBy(*group_by).agg(*aggs)
    return scored.agg(*aggs)


def fit_grade(r2: Column) -> Column:
    """Excellent above 0.9, Good above 0.8, Fair above 0.6, else Poor."""
    return (F.when(r2 > 0.9, "Excellent").when(r2 > 0.8, "Good")
            .when(r2 > 0.6, "Fair").otherwise("Poor"))


def accuracy_grade(mape: Column) -> Column:
    """High below 10% MAPE, Medium below 20%, else Low."""
    return F.when(mape < 10, "High").when(mape < 20, "Medium").otherwise("Low")


def evaluation_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                      group_by: Sequence[str] = ()) -> DataFrame:
    """Metrics and residual moments with fit and accuracy grades, per group."""
    scored = _labelled(df, label, prediction)
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    aggs = [c.alias(k) for k, c in metric_aggregates(label, prediction).items()
            if k != "zero_labels"]
    aggs += [F.avg(e).alias("residual_mean"), F.stddev_pop(e).alias("residual_std")]
    out = scored.groupBy(*group_by).agg(*aggs) if group_by else scored.agg(*aggs)
    return out.withColumns({"fit_grade": fit_grade(F.col("r2")),
                            "accuracy_grade": accuracy_grade(F.col("mape"))})


def metrics_long(metrics: DataFrame, keys: Sequence[str] = (),
                 names: Sequence[str] = DRIFT_METRICS) -> DataFrame:
    """One row per (keys, metric) with a non-NULL value."""
    long = metrics.unpivot(list(keys), list(names), "metric", "value")
    return long.filter(F.col("value").isNotNull())


def drift_columns(baseline: Column, current: Column, threshold: float = 0.1) -> dict[str, Column]:
    """``change``, ``relative_change`` and ``drifted`` for a metric pair.

    The change is relative to the absolute baseline, so a negative baseline
    (a poor R²) can still drift; from a zero baseline any change is drift.
    Improvements count as drift as well.
    """
    change = F.abs(current - baseline)
    relative = F.when(baseline != 0, change / F.abs(baseline))
    drifted = F.coalesce(relative > threshold, (baseline == 0) & (change > 0))
    return {"change": change, "relative_change": relative, "drifted": drifted}


def period_drift(df: DataFrame, period: Column, label: str = "label",
                 prediction: str = "prediction", threshold: float = 0.1,
                 names: Sequence[str] = DRIFT_METRICS) -> DataFrame:
    """Drift between the 'baseline' and 'current' periods of one table.

    ``period`` names each row's period (NULL for rows in neither). Both
    periods' metrics come from one grouped pass over the table.
    """
    by_period = regression_metrics(df.withColumn("__period", period).filter(
        F.col("__period").isNotNull()), label, prediction, group_by=["__period"])
    return metric_drift(by_period.filter(F.col("__period") == "baseline"),
                        by_period.filter(F.col("__period") == "current"), threshold, names)


def metric_drift(baseline: DataFrame, current: DataFrame, threshold: float = 0.1,
                 names: Sequence[str] = DRIFT_METRICS) -> DataFrame:
    """Compare two one-row metric frames; one row per metric on both sides.

    ``any_drift`` is true on every row when some metric drifted. The frame
    has at most one row per metric name, so the flag is a window over all of
    its rows.
    """
    b = metrics_long(baseline, names=names).withColumnRenamed("value", "baseline")
    c = metrics_long(current, names=names).withColumnRenamed("value", "current")
    joined = b.join(c, "metric", "inner")
    cols = drift_columns(F.col("baseline"), F.col("current"), threshold)
    out = joined.select("metric", "baseline", "current",
                        *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("any_drift", F.bool_or("drifted").over(Window.partitionBy()))
