"""Feature jobs over the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regforge.operators import features as ops
from regforge.operators.preparation import DEFAULT_NON_FEATURES, prepare_features as prepare
from regforge.plans.cleaning import clean_records, raw_records


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the record timestamp (UTC)."""
    return ops.time_features(raw_records(spark, data_dir), "timestamp")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares of age, income and tenure_months."""
    return ops.polynomial_features(raw_records(spark, data_dir),
                                   ["age", "income", "tenure_months"], degree=2)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products age × income and tenure_months × visits_30d."""
    return ops.interaction_features(raw_records(spark, data_dir),
                                    [("age", "income"), ("tenure_months", "visits_30d")])


def group_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income mean, std, min and max per branch and per category, on every row."""
    return ops.group_stat_features(raw_records(spark, data_dir),
                                   ["branch_id", "category"], ["income"])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 numerical columns by absolute correlation with the target."""
    ranks = ops.select_features(raw_records(spark, data_dir), target="target", top_k=20,
                                exclude=["id", "branch_id"])
    return ops.feature_ranks_frame(spark, ranks)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with selected features in rank order, then target and id."""
    out, _ = prepare(clean_records(spark, data_dir), non_features=DEFAULT_NON_FEATURES)
    return out


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

CALENDAR_PARTS_SQL = """
SELECT r.*,
       CAST(year(timezone('UTC', r."timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', r."timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', r."timestamp")) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', r."timestamp")) AS INTEGER) AS hour,
       CAST(dayofweek(timezone('UTC', r."timestamp")) + 1 AS INTEGER) AS dayofweek,
       CAST(quarter(timezone('UTC', r."timestamp")) AS INTEGER) AS quarter
FROM raw_records r
"""

SQUARES_SQL = """
SELECT *, pow(CAST(age AS DOUBLE), 2) AS age_poly_2, pow(income, 2) AS income_poly_2,
       pow(CAST(tenure_months AS DOUBLE), 2) AS tenure_months_poly_2
FROM raw_records
"""

PAIR_PRODUCTS_SQL = """
SELECT *, CAST(age AS DOUBLE) * income AS age_income_interaction,
       CAST(tenure_months AS DOUBLE) * CAST(visits_30d AS DOUBLE)
         AS tenure_months_visits_30d_interaction
FROM raw_records
"""

INCOME_GROUP_STATS_SQL = """
WITH v AS (SELECT branch_id, category,
                  CASE WHEN NOT isnan(income) THEN income END AS income FROM raw_records),
b AS (SELECT branch_id, avg(income) AS m, stddev_samp(income) AS s, min(income) AS lo,
             max(income) AS hi FROM v GROUP BY branch_id),
c AS (SELECT category, avg(income) AS m, stddev_samp(income) AS s, min(income) AS lo,
             max(income) AS hi FROM v GROUP BY category)
SELECT r.*, b.m AS income_branch_id_mean, b.s AS income_branch_id_std,
       b.lo AS income_branch_id_min, b.hi AS income_branch_id_max,
       c.m AS income_category_mean, c.s AS income_category_std,
       c.lo AS income_category_min, c.hi AS income_category_max
FROM raw_records r
LEFT JOIN b ON r.branch_id IS NOT DISTINCT FROM b.branch_id
LEFT JOIN c ON r.category IS NOT DISTINCT FROM c.category
"""

TARGET_CORRELATION_RANKS_SQL = """
WITH wide AS (
  SELECT target, CAST(age AS DOUBLE) AS age, income,
         CAST(tenure_months AS DOUBLE) AS tenure_months, balance,
         CAST(visits_30d AS DOUBLE) AS visits_30d, CAST(score AS DOUBLE) AS score,
         CAST(record_version AS DOUBLE) AS record_version
  FROM raw_records),
long AS (SELECT * FROM (UNPIVOT wide ON age, income, tenure_months, balance, visits_30d, score,
         record_version INTO NAME feature VALUE v)
         WHERE NOT isnan(v) AND target IS NOT NULL AND NOT isnan(target)),
c AS (SELECT feature,
             CASE WHEN regr_sxx(target, v) > 0 AND regr_syy(target, v) > 0
                  THEN abs(regr_sxy(target, v) / sqrt(regr_sxx(target, v) * regr_syy(target, v)))
             END AS abs_r
      FROM long GROUP BY feature),
p AS (SELECT * FROM (VALUES ('age', 5), ('income', 6), ('tenure_months', 8), ('balance', 9),
                            ('visits_30d', 10), ('score', 11), ('record_version', 13))
      AS t(feature, position))
SELECT feature, CAST(position AS INTEGER) AS position, abs_r,
       CAST(row_number() OVER (ORDER BY abs_r DESC, position) AS INTEGER) AS rank
FROM c JOIN p USING (feature) WHERE abs_r IS NOT NULL
QUALIFY rank <= 20
"""
