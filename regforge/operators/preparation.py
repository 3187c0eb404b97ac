"""The training job's data preparation, split into fit and apply halves.

``clean_records`` removes exact repeats, fills ``age`` (mean), ``income``
(median) and ``category`` (mode), then trims ``income`` and ``age`` outliers
with interquartile fences. ``prepare_features`` adds calendar and squared
features to the cleaned rows and keeps the columns most correlated with the
target. The fitted values (fills, fences, selected features) are returned
next to the rows, and the model pipeline stores them so that scoring applies
exactly what training learned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regforge.operators.cleaning import (
    FillValues, dedup_rows, fit_fills, remove_outliers_iqr,
)
from regforge.operators.features import (
    FeatureRank, polynomial_features, select_features, time_features,
)
from regforge.session import materialize

#: The training job's fill strategy, applied in this order.
DEFAULT_FILL_STRATEGY = {"age": "mean", "income": "median", "category": "mode"}
#: Columns trimmed by interquartile fences, in this order.
DEFAULT_OUTLIER_COLUMNS = ("income", "age")
#: Columns that get squared features.
DEFAULT_SQUARED_COLUMNS = ("age", "income", "tenure_months")
#: Numerical columns that are keys or bookkeeping, never model features.
DEFAULT_NON_FEATURES = ("id", "branch_id", "record_version")


@dataclass
class CleaningFit:
    fills: FillValues
    bounds: dict


def clean_records(df: DataFrame, stage_path: str | None = None,
                  fill_strategy: dict | None = None,
                  outlier_columns: Sequence[str] = DEFAULT_OUTLIER_COLUMNS) -> tuple[DataFrame, CleaningFit]:
    """Distinct rows, fitted fills, then sequential IQR trimming.

    The distinct rows feed every later statistic, so they are written once
    to ``stage_path`` (a folder in the shared work area) and read back; the
    full-row shuffle then runs once instead of once per statistic.
    """
    fill_strategy = dict(DEFAULT_FILL_STRATEGY if fill_strategy is None else fill_strategy)
    distinct = dedup_rows(df)
    if stage_path:
        distinct = materialize(distinct, stage_path)
    fills = fit_fills(distinct, fill_strategy)
    filled = fills.apply(distinct)
    trimmed, bounds = remove_outliers_iqr(filled, list(outlier_columns))
    return trimmed, CleaningFit(fills=fills, bounds=bounds)


def derive_features(df: DataFrame, timestamp_col: str | None = "timestamp",
                    squared: Sequence[str] = DEFAULT_SQUARED_COLUMNS) -> DataFrame:
    """Calendar parts (when the timestamp exists) and squares."""
    if timestamp_col and timestamp_col in df.columns:
        df = time_features(df, timestamp_col)
    present = [c for c in squared if c in df.columns]
    return polynomial_features(df, present, degree=2)


def prepare_features(cleaned: DataFrame, target: str = "target", key: str = "id",
                     top_k: int = 20, timestamp_col: str | None = "timestamp",
                     squared: Sequence[str] = DEFAULT_SQUARED_COLUMNS,
                     non_features: Sequence[str] = DEFAULT_NON_FEATURES,
                     ) -> tuple[DataFrame, list[FeatureRank]]:
    """Model-ready rows: selected features in rank order, then target, then key."""
    derived = derive_features(cleaned, timestamp_col, squared)
    ranks = select_features(derived, target=target, top_k=top_k,
                            exclude=[key, *non_features])
    features = [r.feature for r in ranks]
    return derived.select(*features, target, key), ranks
