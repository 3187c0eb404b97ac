"""Monitoring jobs over logged predictions and late-arriving labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.operators import evaluation as ev
from regforge.operators import intervals
from regforge.plans.tables import read_table
from regforge.session import new_work_dir
from regforge.sources.files import read_json_record, sink_json_record

LABEL, PREDICTION = "actual", "prediction"
BASELINE_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
CURRENT_START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

EVALUATION_REPORT_SCHEMA = ("model_version string, n bigint, mse double, rmse double, "
                            "mae double, r2 double, mape double, residual_mean double, "
                            "residual_std double, fit_grade string, accuracy_grade string")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics over every labelled prediction, all versions together."""
    return ev.regression_metrics(prediction_log(spark, data_dir), LABEL, PREDICTION)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual mean, population std, corrected skewness and kurtosis."""
    return ev.residual_stats(prediction_log(spark, data_dir), LABEL, PREDICTION)


def metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model version over labelled predictions."""
    return ev.regression_metrics(prediction_log(spark, data_dir), LABEL, PREDICTION,
                                 group_by=["model_version"])


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded metrics per model version, written as JSON and read back."""
    report = ev.evaluation_report(prediction_log(spark, data_dir), LABEL, PREDICTION,
                                  group_by=["model_version"])
    path = new_work_dir(spark, "evaluation-report") + "/report.json"
    sink_json_record(report.select(*[c.split()[0] for c in
                                     EVALUATION_REPORT_SCHEMA.split(", ")]), path)
    return read_json_record(spark, path, EVALUATION_REPORT_SCHEMA)


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% band for each prediction without a label, from its model version's known errors."""
    return intervals.calibrated_intervals(
        prediction_log(spark, data_dir), LABEL, PREDICTION, "model_version", new_work_dir(spark, "intervals")
    ).select("log_id", "id", "model_version", PREDICTION, "ci_lower", "ci_upper")


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics from July 2025 on against those before 2025, with drift flags."""
    scored_at = F.col("scored_at")
    period = (F.when(scored_at < F.lit(BASELINE_END), "baseline")
              .when(scored_at >= F.lit(CURRENT_START), "current"))
    return ev.period_drift(prediction_log(spark, data_dir), period, LABEL, PREDICTION,
                           threshold=0.1)


def version_drift(log: DataFrame, label: str = LABEL, prediction: str = PREDICTION,
                  version_col: str = "model_version", time_col: str = "scored_at",
                  threshold: float = 0.1) -> DataFrame:
    """Drift of each model version against the version deployed before it.

    Versions are ordered by their first scoring time. One grouped pass over
    the log gives each version's first use (over all its rows) and its
    metrics (over its labelled rows); the ordering window and the pairing
    join then run over that frame of one row per version, not the log.
    """
    labelled = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    masked = log.select(version_col, time_col,
                        F.when(labelled, F.col(label)).alias("__y"),
                        F.when(labelled, F.col(prediction)).alias("__p"))
    aggs = ev.metric_aggregates("__y", "__p")
    per_version = masked.groupBy(version_col).agg(
        F.min(time_col).alias("_first"), *[aggs[m].alias(m) for m in ev.DRIFT_METRICS])
    ordered = per_version.withColumn(
        "baseline_version", F.lag(version_col).over(Window.orderBy("_first", version_col)))
    long = ev.metrics_long(per_version.drop("_first"), keys=[version_col])
    cur = ordered.filter(F.col("baseline_version").isNotNull()).select(
        version_col, "baseline_version").join(long, version_col)
    base = long.select(F.col(version_col).alias("baseline_version"), "metric",
                       F.col("value").alias("baseline"))
    paired = cur.withColumnRenamed("value", "current").join(
        base, ["baseline_version", "metric"])
    cols = ev.drift_columns(F.col("baseline"), F.col("current"), threshold)
    return paired.select(version_col, "baseline_version", "metric", "baseline", "current",
                         *[v.alias(k) for k, v in cols.items()])


def version_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric drift of each model version against its predecessor."""
    return version_drift(prediction_log(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

_METRICS = """
count(*) AS n,
avg((actual - prediction) * (actual - prediction)) AS mse,
sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
avg(abs(actual - prediction)) AS mae,
CASE WHEN var_pop(actual) > 0
     THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2,
avg(CASE WHEN actual <> 0 THEN abs((actual - prediction) / actual) END) * 100 AS mape"""

LABELLED_METRICS_SQL = f"""
SELECT {_METRICS}, count(*) FILTER (WHERE actual = 0) AS zero_labels
FROM prediction_log WHERE actual IS NOT NULL
"""

VERSION_METRICS_SQL = f"""
SELECT model_version, {_METRICS}, count(*) FILTER (WHERE actual = 0) AS zero_labels
FROM prediction_log WHERE actual IS NOT NULL GROUP BY model_version
"""

RESIDUAL_MOMENTS_SQL = """
SELECT count(*) AS n, avg(actual - prediction) AS mean, stddev_pop(actual - prediction) AS std,
       skewness(actual - prediction) AS skewness, kurtosis(actual - prediction) AS kurtosis
FROM prediction_log WHERE actual IS NOT NULL
"""

GRADED_VERSION_REPORT_SQL = f"""
WITH m AS (
  SELECT model_version, {_METRICS},
         avg(actual - prediction) AS residual_mean,
         stddev_pop(actual - prediction) AS residual_std
  FROM prediction_log WHERE actual IS NOT NULL GROUP BY model_version)
SELECT *,
       CASE WHEN r2 > 0.9 THEN 'Excellent' WHEN r2 > 0.8 THEN 'Good'
            WHEN r2 > 0.6 THEN 'Fair' ELSE 'Poor' END AS fit_grade,
       CASE WHEN mape < 10 THEN 'High' WHEN mape < 20 THEN 'Medium' ELSE 'Low' END
         AS accuracy_grade
FROM m
"""

_DRIFT = """
change, CASE WHEN baseline <> 0 THEN change / abs(baseline) END AS relative_change,
coalesce(change / CASE WHEN baseline <> 0 THEN abs(baseline) END > 0.1,
         baseline = 0 AND change > 0) AS drifted"""

PERIOD_DRIFT_SQL = f"""
WITH b AS (SELECT {_METRICS} FROM prediction_log
           WHERE actual IS NOT NULL AND scored_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
c AS (SELECT {_METRICS} FROM prediction_log
      WHERE actual IS NOT NULL AND scored_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
bl AS (UNPIVOT (SELECT mse, r2, mae FROM b) ON mse, r2, mae INTO NAME metric VALUE baseline),
cl AS (UNPIVOT (SELECT mse, r2, mae FROM c) ON mse, r2, mae INTO NAME metric VALUE current),
j AS (SELECT metric, baseline, current, abs(current - baseline) AS change
      FROM bl JOIN cl USING (metric)),
d AS (SELECT metric, baseline, current, {_DRIFT} FROM j)
SELECT *, bool_or(drifted) OVER () AS any_drift FROM d
"""

PREDECESSOR_DRIFT_SQL = f"""
WITH m AS (SELECT model_version, min(scored_at) AS first_at FROM prediction_log
           GROUP BY model_version),
o AS (SELECT model_version,
             lag(model_version) OVER (ORDER BY first_at, model_version) AS baseline_version
      FROM m),
v AS (SELECT model_version, {_METRICS} FROM prediction_log
      WHERE actual IS NOT NULL GROUP BY model_version),
l AS (UNPIVOT (SELECT model_version, mse, r2, mae FROM v) ON mse, r2, mae
      INTO NAME metric VALUE value),
j AS (SELECT o.model_version, o.baseline_version, cur.metric, base.value AS baseline,
             cur.value AS current, abs(cur.value - base.value) AS change
      FROM o JOIN l cur ON cur.model_version = o.model_version
             JOIN l base ON base.model_version = o.baseline_version
                        AND base.metric = cur.metric)
SELECT model_version, baseline_version, metric, baseline, current, {_DRIFT} FROM j
"""

CALIBRATED_INTERVALS_SQL = """
WITH errors AS (
  SELECT model_version, abs(actual - prediction) AS error,
         row_number() OVER (PARTITION BY model_version ORDER BY abs(actual - prediction)) AS k,
         count(*) OVER (PARTITION BY model_version) AS n
  FROM prediction_log
  WHERE actual IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(actual) AND NOT isnan(prediction)
), widths AS (
  SELECT model_version, min(error) AS w FROM errors WHERE 20 * k >= 19 * (n + 1) GROUP BY model_version
)
SELECT log_id, id, model_version, prediction,
       CASE WHEN NOT isnan(prediction) THEN prediction - w END AS ci_lower,
       CASE WHEN NOT isnan(prediction) THEN prediction + w END AS ci_upper
FROM prediction_log LEFT JOIN widths USING (model_version)
WHERE actual IS NULL OR isnan(actual)
"""
