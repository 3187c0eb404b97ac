"""Derived features and correlation-based feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regforge.functions.calendar import calendar_parts
from regforge.functions.columns import field_type, numeric_columns, valid_number
from regforge.functions.stats import safe_corr
from regforge.session import materialize, new_work_dir


def time_features(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add ``year, month, day, hour, dayofweek, quarter`` of the timestamp (UTC).

    Parts are ints and NULL for a NULL timestamp; a derived name that already
    exists is replaced in place.
    """
    wall_clock = isinstance(field_type(df, timestamp_col), T.TimestampNTZType)
    return df.withColumns(calendar_parts(F.col(timestamp_col), wall_clock=wall_clock))


def polynomial_features(df: DataFrame, columns: Sequence[str], degree: int = 2) -> DataFrame:
    """Add ``{c}_poly_{d}`` = c ** d in double for d from 2 to ``degree``.

    Powers of single columns only, no cross terms (MLlib's
    ``PolynomialExpansion`` would add those).
    """
    exprs = {}
    for c in columns:
        for d in range(2, degree + 1):
            exprs[f"{c}_poly_{d}"] = F.pow(F.col(c).cast("double"), F.lit(float(d)))
    return df.withColumns(exprs) if exprs else df


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``{a}_{b}_interaction`` = a * b computed in double (no overflow)."""
    exprs = {f"{a}_{b}_interaction": F.col(a).cast("double") * F.col(b).cast("double")
             for a, b in pairs}
    return df.withColumns(exprs) if exprs else df


#: Most groups whose statistics are sent to every task.
BROADCAST_GROUPS = 100_000


def group_stat_features(df: DataFrame, group_cols: Sequence[str],
                        value_cols: Sequence[str]) -> DataFrame:
    """Per grouping column separately, add mean, sample std, min and max.

    Columns are ``{value}_{group}_mean``, ``_std``, ``_min`` and ``_max``,
    computed over the whole group (NULL values skipped, NaN skipped, NULL
    group values forming one group). Each grouping is an aggregate, combined
    map-side, so a hot group never lands whole in one task. It is written and
    counted first: up to ``BROADCAST_GROUPS`` groups are sent to the rows,
    which then stay where they are. More are joined by shuffle.
    """
    work = new_work_dir(df.sparkSession, "group-statistics")
    out = df
    for g in group_cols:
        aggs = []
        for v in value_cols:
            val = valid_number(df, v)
            aggs += [F.avg(val).alias(f"{v}_{g}_mean"),
                     F.stddev_samp(val).alias(f"{v}_{g}_std"),
                     F.min(val).alias(f"{v}_{g}_min"),
                     F.max(val).alias(f"{v}_{g}_max")]
        key = f"__key_{g}"
        stats = materialize(df.groupBy(F.col(g).alias(key)).agg(*aggs), f"{work}/{len(out.columns)}")
        if stats.count() <= BROADCAST_GROUPS:
            stats = F.broadcast(stats)
        out = (out.join(stats, out[g].eqNullSafe(stats[key]), "left")
               .drop(key))
    return out


@dataclass(frozen=True)
class FeatureRank:
    feature: str
    position: int
    abs_r: float
    rank: int


def target_correlations(df: DataFrame, target: str,
                        candidates: Sequence[str]) -> dict[str, float | None]:
    """Pearson r of each candidate with the target, in one aggregate.

    NULL and NaN are skipped pair by pair; constant or too-short pairs give
    None instead of an error.
    """
    y = valid_number(df, target)
    row = df.agg(*[safe_corr(y, valid_number(df, c)).alias(f"r{i}")
                   for i, c in enumerate(candidates)]).first()
    return {c: row[f"r{i}"] for i, c in enumerate(candidates)}


def select_features(df: DataFrame, target: str = "target", top_k: int = 20,
                    exclude: Sequence[str] = ("id",),
                    candidates: Sequence[str] | None = None) -> list[FeatureRank]:
    """Rank numerical candidates by |r| with the target and keep the top ``k``.

    Candidates default to every numerical column other than the target and
    ``exclude``, in schema order; those with an undefined correlation are
    skipped; ties keep schema order.
    """
    positions = {name: i + 1 for i, name in enumerate(df.columns)}
    if candidates is None:
        candidates = numeric_columns(df, exclude=[target, *exclude])
    if not candidates:
        return []
    corrs = target_correlations(df, target, candidates)
    scored = [(abs(r), positions[c], c) for c, r in corrs.items() if r is not None]
    scored.sort(key=lambda t: (-t[0], t[1]))
    return [FeatureRank(c, pos, a, i + 1) for i, (a, pos, c) in enumerate(scored[:top_k])]


def feature_ranks_frame(spark, ranks: Sequence[FeatureRank]) -> DataFrame:
    schema = "feature string, position int, abs_r double, rank int"
    return spark.createDataFrame([(r.feature, r.position, r.abs_r, r.rank) for r in ranks],
                                 schema)
