"""Cleaning jobs over the raw records."""

from __future__ import annotations

from importlib.resources import files as resource_files

from pyspark.sql import DataFrame, SparkSession

from regforge.operators import cleaning
from regforge.operators.preparation import clean_records as clean_operator
from regforge.plans.tables import read_table
from regforge.session import new_work_dir


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_records")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows removed (all 15 columns compared)."""
    return cleaning.dedup_rows(raw_records(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arbitrary row per id."""
    return cleaning.dedup_by_key(raw_records(spark, data_dir), ["id"])


def latest_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the most recently loaded version (corrected re-sends win)."""
    return cleaning.latest_record_per_id(raw_records(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose balance is not NULL (NaN balances stay)."""
    return cleaning.drop_nulls(raw_records(spark, data_dir), "balance")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL age filled with the mean age, truncated toward zero."""
    return cleaning.impute_mean(raw_records(spark, data_dir), "age")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL income filled with the lower median income."""
    return cleaning.impute_median(raw_records(spark, data_dir), "income")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL category filled with the most frequent category."""
    return cleaning.impute_mode(raw_records(spark, data_dir), "category")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL channel becomes 'unknown' and NULL visits_30d becomes 0."""
    return cleaning.impute_constant(raw_records(spark, data_dir),
                                    {"channel": "unknown", "visits_30d": 0})


def impute_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows without a target, then fill age, income and category."""
    strategy = {"target": "drop", "age": "mean", "income": "median", "category": "mode"}
    out, _ = cleaning.impute_strategy(raw_records(spark, data_dir), strategy)
    return out


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside the income fences, then inside the age fences."""
    out, _ = cleaning.remove_outliers_iqr(raw_records(spark, data_dir), ["income", "age"])
    return out


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's cleaning: distinct rows, fills, income and age fences."""
    stage = new_work_dir(spark, "clean-records") + "/distinct"
    out, _ = clean_operator(raw_records(spark, data_dir), stage_path=stage)
    return out


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_records"

LATEST_RECORD_SQL = """
SELECT * FROM raw_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, record_version DESC) = 1
"""

NON_NULL_BALANCE_SQL = "SELECT * FROM raw_records WHERE balance IS NOT NULL"

MEAN_FILLED_AGE_SQL = """
SELECT * REPLACE (coalesce(age, (SELECT CAST(trunc(avg(age)) AS INTEGER) FROM raw_records)) AS age)
FROM raw_records
"""

MEDIAN_FILLED_INCOME_SQL = """
SELECT * REPLACE (coalesce(income, (SELECT quantile_disc(income, 0.5) FROM raw_records
                                    WHERE NOT isnan(income))) AS income)
FROM raw_records
"""

MODE_FILLED_CATEGORY_SQL = """
SELECT * REPLACE (coalesce(category, (SELECT category FROM raw_records WHERE category IS NOT NULL
                                      GROUP BY category ORDER BY count(*) DESC, category
                                      LIMIT 1)) AS category)
FROM raw_records
"""

CONSTANT_FILLED_SQL = """
SELECT * REPLACE (coalesce(visits_30d, 0) AS visits_30d, coalesce(channel, 'unknown') AS channel)
FROM raw_records
"""

STRATEGY_FILLED_SQL = """
WITH d AS (SELECT * FROM raw_records WHERE target IS NOT NULL),
f AS (SELECT CAST(trunc(avg(age)) AS INTEGER) AS a, quantile_disc(income, 0.5) AS i FROM d),
m AS (SELECT category AS c FROM d WHERE category IS NOT NULL
      GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)
SELECT d.* REPLACE (coalesce(d.age, f.a) AS age, coalesce(d.income, f.i) AS income,
                    coalesce(d.category, m.c) AS category)
FROM d, f, m
"""

INCOME_AGE_FENCED_SQL = """
WITH qi AS (SELECT quantile_disc(income, 0.25) AS q1, quantile_disc(income, 0.75) AS q3
            FROM raw_records),
fi AS (SELECT r.* FROM raw_records r, qi
       WHERE r.income BETWEEN qi.q1 - 1.5 * (qi.q3 - qi.q1) AND qi.q3 + 1.5 * (qi.q3 - qi.q1)),
qa AS (SELECT quantile_disc(age, 0.25) AS q1, quantile_disc(age, 0.75) AS q3 FROM fi)
SELECT fi.* FROM fi, qa
WHERE fi.age BETWEEN qa.q1 - 1.5 * (qa.q3 - qa.q1) AND qa.q3 + 1.5 * (qa.q3 - qa.q1)
"""


def clean_records_sql() -> str:
    """Reference SQL of the training job's cleaning (``clean_records.sql``)."""
    return (resource_files("regforge.plans") / "clean_records.sql").read_text()
