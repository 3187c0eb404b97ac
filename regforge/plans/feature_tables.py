"""Feature-table jobs: create, merge, overwrite, read and look up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.operators.asof import with_last_known
from regforge.operators.cleaning import latest_by_key
from regforge.plans.tables import read_table
from regforge.session import new_work_dir
from regforge.sources.feature_table import FeatureTable

#: Update-feed order: the last update per id has the greatest time, then id.
UPDATE_ORDER = ("updated_at", "update_id")


def _new_table(spark: SparkSession, label: str) -> FeatureTable:
    return FeatureTable(spark, new_work_dir(spark, label), "features", ["id"])


def feature_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed table created from the stored feature rows, read back."""
    table = _new_table(spark, "feature-create")
    table.create(read_table(spark, data_dir, "feature_rows"))
    return table.read()


def feature_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature rows with the update feed upserted, read back."""
    table = _new_table(spark, "feature-merge")
    table.create(read_table(spark, data_dir, "feature_rows"))
    table.merge(read_table(spark, data_dir, "feature_updates"), order=UPDATE_ORDER,
                drop=["update_id"])
    return table.read()


def feature_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table replaced by the latest update per id, read back."""
    table = _new_table(spark, "feature-overwrite")
    table.create(read_table(spark, data_dir, "feature_rows"))
    updates = read_table(spark, data_dir, "feature_updates")
    replacement = latest_by_key(updates, ["id"], UPDATE_ORDER).select(
        "id", "age", "income", "category", "tenure_months", "updated_at", "risk_band")
    table.overwrite(replacement)
    return table.read()


def feature_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with the income and score features."""
    table = _new_table(spark, "feature-read")
    table.create(read_table(spark, data_dir, "feature_rows"))
    return table.read(["income", "score"])


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature row of each requested id."""
    table = _new_table(spark, "feature-latest")
    table.create(read_table(spark, data_dir, "feature_rows"))
    return table.latest(read_table(spark, data_dir, "score_requests"))


def merged_features_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table from its update feed, then look up requested ids."""
    table = _new_table(spark, "feature-refresh")
    table.create(read_table(spark, data_dir, "feature_rows"))
    table.merge(read_table(spark, data_dir, "feature_updates"), order=UPDATE_ORDER,
                drop=["update_id"])
    return table.latest(read_table(spark, data_dir, "score_requests"))


def features_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature values that each scoring request could know when it was made.

    Updated columns come from the last update up to then, NULLs included,
    else from the stored row if it is no newer than the request.
    """
    requests = read_table(spark, data_dir, "score_requests").select("id", "requested_at", "requester")
    known = with_last_known(requests, read_table(spark, data_dir, "feature_updates"), "id",
                            "requested_at", "updated_at", new_work_dir(spark, "request-features"),
                            ["update_id"], "update")
    stored = read_table(spark, data_dir, "feature_rows")
    stored = stored.select(F.col("id").alias("stored_id"), F.struct(*stored.columns).alias("stored"))
    fits = (F.col("id") == F.col("stored_id")) & (F.col("stored.updated_at") <= F.col("requested_at"))

    def current(name: str) -> Column:
        return F.when(F.col("update").isNotNull(), F.col(f"update.{name}")).otherwise(F.col(f"stored.{name}")).alias(name)

    return known.join(stored, fits, "left").select(
        "id", "requested_at", "requester", *(current(c) for c in ("age", "income", "category", "tenure_months")),
        "stored.balance", "stored.score", current("updated_at"), "update.risk_band")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

STORED_FEATURES_SQL = "SELECT * FROM feature_rows"

STORED_INCOME_SCORE_SQL = "SELECT id, income, score FROM feature_rows"

REQUESTED_FEATURES_SQL = """
SELECT * FROM feature_rows WHERE id IN (SELECT id FROM score_requests)
"""

_LAST_UPDATE = """
WITH u AS (SELECT * EXCLUDE (update_id) FROM feature_updates
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
                                      update_id DESC) = 1)
"""

LAST_UPDATE_PER_ID_SQL = _LAST_UPDATE + """
SELECT id, age, income, category, tenure_months, updated_at, risk_band FROM u
"""

_MERGED = _LAST_UPDATE + """,
merged AS (
  SELECT coalesce(s.id, u.id) AS id,
         CASE WHEN u.id IS NOT NULL THEN u.age ELSE s.age END AS age,
         CASE WHEN u.id IS NOT NULL THEN u.income ELSE s.income END AS income,
         CASE WHEN u.id IS NOT NULL THEN u.category ELSE s.category END AS category,
         CASE WHEN u.id IS NOT NULL THEN u.tenure_months ELSE s.tenure_months END
           AS tenure_months,
         s.balance, s.score,
         CASE WHEN u.id IS NOT NULL THEN u.updated_at ELSE s.updated_at END AS updated_at,
         u.risk_band
  FROM feature_rows s FULL OUTER JOIN u ON s.id = u.id)
"""

UPSERTED_FEATURES_SQL = _MERGED + "SELECT * FROM merged"

UPSERTED_REQUESTED_FEATURES_SQL = _MERGED + """
SELECT * FROM merged WHERE id IN (SELECT id FROM score_requests)
"""

FEATURES_KNOWN_AT_REQUEST_SQL = """
WITH u AS (SELECT * FROM feature_updates
           QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1),
known AS (SELECT r.id, r.requested_at, r.requester, u.* EXCLUDE (id)
          FROM score_requests r ASOF LEFT JOIN u ON r.id = u.id AND r.requested_at >= u.updated_at)
SELECT k.id, k.requested_at, k.requester,
       CASE WHEN k.update_id IS NOT NULL THEN k.age ELSE s.age END AS age,
       CASE WHEN k.update_id IS NOT NULL THEN k.income ELSE s.income END AS income,
       CASE WHEN k.update_id IS NOT NULL THEN k.category ELSE s.category END AS category,
       CASE WHEN k.update_id IS NOT NULL THEN k.tenure_months ELSE s.tenure_months END AS tenure_months,
       s.balance, s.score, coalesce(k.updated_at, s.updated_at) AS updated_at, k.risk_band
FROM known k LEFT JOIN feature_rows s ON s.id = k.id AND s.updated_at <= k.requested_at
"""
