"""Profiling jobs and the exploration report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regforge.functions.columns import numeric_columns
from regforge.operators import profiling as ops
from regforge.plans.cleaning import raw_records
from regforge.plans.tables import read_table
from regforge.session import new_work_dir
from regforge.sources.files import read_json_record, sink_json_record, sink_overwrite

#: Key and grouping columns left out of numerical profiles.
PROFILE_EXCLUDE = ("id",)
HISTOGRAM_EXCLUDE = ("id", "branch_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULL count and percentage per raw-record column."""
    return ops.quality_report(raw_records(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the raw-record columns that have NULLs."""
    return ops.missing_value_counts(raw_records(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the raw records."""
    return ops.duplicate_count(raw_records(spark, data_dir))


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numerical feature columns (not id or target), in schema order."""
    return ops.numeric_projection(raw_records(spark, data_dir), exclude=("id", "target"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numerical column."""
    return ops.summary_stats(raw_records(spark, data_dir))


def adaptive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows up to 10,000, else a repeatable 10% sample by id (seed 42)."""
    return ops.adaptive_sample(raw_records(spark, data_dir), threshold=10_000,
                               fraction=0.1, seed=42, key="id")


def _histogram_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=HISTOGRAM_EXCLUDE)[:4]


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins for the first four numerical columns."""
    raw = raw_records(spark, data_dir)
    return ops.histogram(raw, _histogram_columns(raw), bins=30)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numerical columns (id excluded)."""
    return ops.correlation_matrix(raw_records(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the incoming records out of 100."""
    return ops.quality_score(read_table(spark, data_dir, "incoming_records"))


def write_exploration_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Profile a table and write the validation record and its profiles.

    The record (``quality_score``) is written as JSON over ``record/``; the
    missing-value, summary, histogram and correlation profiles as Parquet.
    Histogram and correlation read the adaptive sample (10% above 10,000
    rows, by key hash), as an exploration of a large table would. Returns
    the record, read back from its JSON file.
    """
    spark = df.sparkSession
    sink_overwrite(ops.missing_value_counts(df), f"{out_dir}/missing_values")
    sink_overwrite(ops.summary_stats(df), f"{out_dir}/summary")
    key = "id" if "id" in df.columns else None
    sample = ops.adaptive_sample(df, threshold=10_000, fraction=0.1, seed=42, key=key)
    sink_overwrite(ops.histogram(sample, _histogram_columns(df)), f"{out_dir}/histogram")
    sink_overwrite(ops.correlation_matrix(sample), f"{out_dir}/correlation")
    sink_json_record(ops.quality_score(df), f"{out_dir}/record")
    return read_json_record(spark, f"{out_dir}/record", ops.QUALITY_SCORE_SCHEMA)


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw records and write one data validation record."""
    out_dir = new_work_dir(spark, "exploration")
    return write_exploration_report(raw_records(spark, data_dir), out_dir)


def sink_validation_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records' validation record written as JSON (twice: the second
    write replaces the first), read back."""
    out_dir = new_work_dir(spark, "validation-record")
    record = ops.quality_score(raw_records(spark, data_dir))
    sink_json_record(record, f"{out_dir}/record.json")
    sink_json_record(record, f"{out_dir}/record.json")
    return read_json_record(spark, f"{out_dir}/record.json", ops.QUALITY_SCORE_SCHEMA)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

_NULL_COUNTS = """
WITH c AS (
  SELECT count(*) AS total_rows,
         count(*) - count(id) AS id, count(*) - count("timestamp") AS "timestamp",
         count(*) - count(loaded_at) AS loaded_at, count(*) - count(branch_id) AS branch_id,
         count(*) - count(age) AS age, count(*) - count(income) AS income,
         count(*) - count(category) AS category,
         count(*) - count(tenure_months) AS tenure_months,
         count(*) - count(balance) AS balance, count(*) - count(visits_30d) AS visits_30d,
         count(*) - count(score) AS score, count(*) - count(channel) AS channel,
         count(*) - count(record_version) AS record_version,
         count(*) - count(notes) AS notes, count(*) - count(target) AS target
  FROM raw_records),
u AS (UNPIVOT c ON id, "timestamp", loaded_at, branch_id, age, income, category, tenure_months,
      balance, visits_30d, score, channel, record_version, notes, target
      INTO NAME column_name VALUE null_count),
meta AS (SELECT * FROM (VALUES
  ('id', 1, 'bigint'), ('timestamp', 2, 'timestamp'), ('loaded_at', 3, 'timestamp'),
  ('branch_id', 4, 'bigint'), ('age', 5, 'int'), ('income', 6, 'double'),
  ('category', 7, 'string'), ('tenure_months', 8, 'int'), ('balance', 9, 'double'),
  ('visits_30d', 10, 'int'), ('score', 11, 'float'), ('channel', 12, 'string'),
  ('record_version', 13, 'int'), ('notes', 14, 'string'), ('target', 15, 'double'))
  AS t(column_name, position, data_type))
"""

NULL_PROFILE_SQL = _NULL_COUNTS + """
SELECT meta.column_name, CAST(meta.position AS INTEGER) AS position, meta.data_type,
       CAST(u.null_count AS BIGINT) AS null_count,
       CASE WHEN u.total_rows > 0 THEN u.null_count / u.total_rows * 100 END AS null_percentage,
       CAST(u.total_rows AS BIGINT) AS total_rows, 15 AS total_columns
FROM u JOIN meta USING (column_name)
"""

COLUMNS_WITH_NULLS_SQL = _NULL_COUNTS + """
SELECT u.column_name, CAST(u.null_count AS BIGINT) AS null_count,
       u.null_count / u.total_rows * 100 AS null_percentage
FROM u WHERE u.null_count > 0
"""

REPEATED_ROWS_SQL = """
WITH t AS (SELECT count(*) AS n FROM raw_records),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw_records))
SELECT t.n AS total_rows, d.n AS distinct_rows, t.n - d.n AS duplicate_rows FROM t, d
"""

NUMERIC_COLUMNS_SQL = """
SELECT branch_id, age, income, tenure_months, balance, visits_30d, score, record_version
FROM raw_records
"""

_NUMERIC_LONG = """
WITH wide AS (
  SELECT CAST(branch_id AS DOUBLE) AS branch_id, CAST(age AS DOUBLE) AS age, income,
         CAST(tenure_months AS DOUBLE) AS tenure_months, balance,
         CAST(visits_30d AS DOUBLE) AS visits_30d, CAST(score AS DOUBLE) AS score,
         CAST(record_version AS DOUBLE) AS record_version, target
  FROM raw_records),
long AS (SELECT * FROM (UNPIVOT wide ON branch_id, age, income, tenure_months, balance,
         visits_30d, score, record_version, target INTO NAME column_name VALUE v)
         WHERE NOT isnan(v))
"""

NUMERIC_SUMMARY_SQL = _NUMERIC_LONG + """
SELECT column_name, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_disc(v, 0.25) AS q25, quantile_disc(v, 0.5) AS q50,
       quantile_disc(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
"""

PROFILING_SAMPLE_SQL = """
SELECT * FROM raw_records
WHERE (SELECT count(*) FROM raw_records) <= 10000
   OR ('0x' || substr(md5('sample-42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT
      / 4294967296.0 < 0.1
"""

EQUAL_WIDTH_BINS_SQL = """
WITH v AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM raw_records WHERE age IS NOT NULL
  UNION ALL SELECT 'income', income FROM raw_records
            WHERE income IS NOT NULL AND NOT isnan(income)
  UNION ALL SELECT 'tenure_months', CAST(tenure_months AS DOUBLE) FROM raw_records
            WHERE tenure_months IS NOT NULL
  UNION ALL SELECT 'balance', balance FROM raw_records
            WHERE balance IS NOT NULL AND NOT isnan(balance)),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v GROUP BY column_name),
b AS (SELECT v.column_name,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((v.v - r.lo) / (r.hi - r.lo) * 30) AS INTEGER) + 1, 30)
             END AS bin,
             r.lo, CASE WHEN r.hi = r.lo THEN 0.0 ELSE (r.hi - r.lo) / 30 END AS w
      FROM v JOIN r USING (column_name))
SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower,
       lo + bin * w AS upper, count(*) AS count
FROM b GROUP BY column_name, bin, lo, w
"""

PAIRWISE_CORRELATION_SQL = """
WITH wide AS (
  SELECT row_number() OVER () AS rid,
         CAST(branch_id AS DOUBLE) AS branch_id, CAST(age AS DOUBLE) AS age, income,
         CAST(tenure_months AS DOUBLE) AS tenure_months, balance,
         CAST(visits_30d AS DOUBLE) AS visits_30d, CAST(score AS DOUBLE) AS score,
         CAST(record_version AS DOUBLE) AS record_version, target
  FROM raw_records),
long AS (SELECT * FROM (UNPIVOT wide ON branch_id, age, income, tenure_months, balance,
         visits_30d, score, record_version, target INTO NAME col VALUE v) WHERE NOT isnan(v)),
pairs AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
          FROM long a JOIN long b USING (rid))
SELECT col_a, col_b,
       CASE WHEN col_a = col_b THEN CASE WHEN regr_sxx(y, x) > 0 THEN 1.0 END
            WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM pairs GROUP BY col_a, col_b
"""

INCOMING_QUALITY_SCORE_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         sum((id IS NULL)::INT + ("timestamp" IS NULL)::INT + (branch_id IS NULL)::INT
             + (age IS NULL)::INT + (income IS NULL)::INT + (category IS NULL)::INT
             + (tenure_months IS NULL)::INT + (balance IS NULL)::INT
             + (visits_30d IS NULL)::INT + (score IS NULL)::INT + (channel IS NULL)::INT
             + (record_version IS NULL)::INT + (target IS NULL)::INT
             + (file_name IS NULL)::INT + (arrived_at IS NULL)::INT) AS nulls
  FROM incoming_records),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM incoming_records)),
m AS (SELECT t.n AS total_rows, t.n - d.n AS duplicate_rows,
             CASE WHEN t.n > 0 THEN t.nulls / (t.n * 15) * 100 END AS missing
      FROM t, d)
SELECT total_rows, 15 AS total_columns, duplicate_rows, missing AS missing_data_percentage,
       10 AS numerical_columns, 5 AS categorical_columns,
       CAST(100 - CASE WHEN duplicate_rows > 0 THEN 10 ELSE 0 END
                - CASE WHEN missing > 5 THEN 20 ELSE 0 END
                - CASE WHEN missing > 15 THEN 30 ELSE 0 END AS INTEGER) AS quality_score
FROM m
"""
