"""Data profiling: NULL counts, duplicates, summaries, histograms, correlations.

Every profile is one or two wide aggregates over the table (a column per
statistic), not a job per column; only the aggregate row reaches the
driver, where it is reshaped into a small long-format frame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regforge.functions.columns import field_type, is_numeric, numeric_columns, valid_number
from regforge.functions.hashing import key_uniform, sample_salt
from regforge.operators.quantiles import discrete_quantiles

QUALITY_REPORT_SCHEMA = ("column_name string, position int, data_type string, null_count bigint, "
                         "null_percentage double, total_rows bigint, total_columns int")


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: position, type, NULL count and percentage, with table counts.

    NaN is a value, not a NULL. The percentage is NULL for an empty table.
    One aggregate computes every count; the result is reshaped lazily.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(field_type(df, c).simpleString()).alias("data_type"),
                        F.col(f"_n{i}").cast("bigint").alias("null_count"))
               for i, c in enumerate(names)]
    long = counts.select(F.col("_rows").alias("total_rows"),
                         F.explode(F.array(*entries)).alias("e"))
    rows = F.col("total_rows")
    return long.select(
        "e.column_name", "e.position", "e.data_type", "e.null_count",
        F.when(rows > 0, F.col("e.null_count") / rows * 100).alias("null_percentage"),
        rows.cast("bigint").alias("total_rows"),
        F.lit(len(names)).alias("total_columns"),
    )


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Only the columns that have NULLs, with count and percentage."""
    return (quality_report(df).filter(F.col("null_count") > 0)
            .select("column_name", "null_count", "null_percentage"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """``total_rows, distinct_rows, duplicate_rows`` in one shuffle."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).withColumn(
        "duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def numeric_projection(df: DataFrame, exclude: Sequence[str] = ("id", "target")) -> DataFrame:
    """Only the numerical columns (every numeric type) not excluded, in schema order."""
    return df.select(*numeric_columns(df, exclude=exclude))


SUMMARY_SCHEMA = ("column_name string, count bigint, mean double, stddev double, min double, "
                  "q25 double, q50 double, q75 double, max double")


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, exact discrete quartiles and max.

    NULL and NaN are skipped. Moments and extremes come from one aggregate;
    the quartiles from the shared quantile passes.
    """
    columns = list(columns) if columns is not None else numeric_columns(df, exclude=["id"])
    aggs = []
    for i, c in enumerate(columns):
        v = valid_number(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    quarts = discrete_quantiles(df, {c: [0.25, 0.5, 0.75] for c in columns})
    out = []
    for i, c in enumerate(columns):
        q = [None if v is None else float(v) for v in quarts[c]]
        out.append((c, int(row[f"n{i}"]), row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"],
                    q[0], q[1], q[2], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(out, SUMMARY_SCHEMA)


def adaptive_sample(df: DataFrame, threshold: int = 10_000, fraction: float = 0.1,
                    seed: int = 42, key: str | None = "id") -> DataFrame:
    """All rows up to ``threshold`` rows, else a repeatable ``fraction`` sample.

    With a key, a row is kept when its key hash falls below ``fraction``: the
    decision depends only on key and seed, so it holds across runs and
    partitionings and keeps or drops all repeats of a key together.
    """
    n = df.count()
    if n <= threshold:
        return df
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    return df.filter(key_uniform(F.col(key), sample_salt(seed)) < F.lit(fraction))


HISTOGRAM_SCHEMA = "column_name string, bin int, lower double, upper double, count bigint"


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins per column over non-NULL, non-NaN values.

    A value's bin is ``floor((v - min) / (max - min) * bins) + 1``, the
    maximum going to the last bin; a constant column has one bin. One
    aggregate finds the ranges, then one grouped count over (column, bin)
    pairs gives the counts: each row contributes one small entry per column.
    """
    columns = list(columns)
    ranges = df.agg(*[F.min(valid_number(df, c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(valid_number(df, c)).alias(f"hi{i}") for i, c in enumerate(columns)]
                    ).first()
    entries, lower, width = [], {}, {}
    for i, c in enumerate(columns):
        lo, hi = ranges[f"lo{i}"], ranges[f"hi{i}"]
        if lo is None:
            continue
        v = valid_number(df, c)
        if hi == lo:
            b = F.when(v.isNotNull(), F.lit(1))
            width[c] = 0.0
        else:
            raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)) + 1
            # least() skips NULLs, so a missing value must stay NULL explicitly.
            b = F.when(v.isNotNull(), F.least(raw, F.lit(bins)).cast("int"))
            width[c] = (hi - lo) / bins
        lower[c] = lo
        entries.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    if not entries:
        return df.sparkSession.createDataFrame([], HISTOGRAM_SCHEMA)
    long = df.select(F.explode(F.array(*entries)).alias("e")).filter(F.col("e.bin").isNotNull())
    counts = long.groupBy("e.column_name", "e.bin").agg(F.count(F.lit(1)).alias("count"))
    lo_expr = F.lit(None).cast("double")
    w_expr = F.lit(None).cast("double")
    for c in lower:
        lo_expr = F.when(F.col("column_name") == c, F.lit(lower[c])).otherwise(lo_expr)
        w_expr = F.when(F.col("column_name") == c, F.lit(width[c])).otherwise(w_expr)
    b = F.col("bin")
    return counts.select("column_name", b.cast("int").alias("bin"),
                         (lo_expr + (b - 1) * w_expr).alias("lower"),
                         (lo_expr + b * w_expr).alias("upper"),
                         F.col("count").cast("bigint"))


CORRELATION_SCHEMA = "col_a string, col_b string, r double"


def _cross_products(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Per ordered pair of columns and task: sums over the rows where both have a value.

    ``low`` and ``high`` are the extremes of the first column over those rows.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = low = high = None
        for batch in batches:
            x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            known = ~np.isnan(x)
            zeroed, ones = np.where(known, x, 0.0), known.astype(float)
            found = np.stack([ones.T @ ones, zeroed.T @ ones, (zeroed * zeroed).T @ ones, zeroed.T @ zeroed])
            shared = [known & known[:, [k]] for k in range(x.shape[1])]
            least = np.stack([np.where(both, x, np.inf).min(axis=0, initial=np.inf) for both in shared], axis=1)
            most = np.stack([np.where(both, x, -np.inf).max(axis=0, initial=-np.inf) for both in shared], axis=1)
            sums = found if sums is None else sums + found
            low = least if low is None else np.minimum(low, least)
            high = most if high is None else np.maximum(high, most)
        if sums is not None:
            a, b = np.indices(low.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ravel()) for part in (a, b, *sums, low, high)],
                names=["a", "b", "n", "x", "xx", "xy", "low", "high"])

    return df.select(*[v.alias(f"c{k}") for k, v in enumerate(values)]).mapInArrow(
        multiply, "a long, b long, n double, x double, xx double, xy double, low double, high double")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numerical columns, diagonal included.

    Pairs skip rows where either value is NULL or NaN; a constant column or
    fewer than two rows give NULL; ``r(a, a)`` is 1 unless NULL. Each task
    multiplies its rows into one small matrix per sum, with gaps masked, and
    the matrices are added up. Values are taken relative to their column's
    mean, which keeps the sums exact for columns far from zero.
    """
    columns = list(columns) if columns is not None else numeric_columns(df, exclude=["id"])
    if not columns:
        return df.sparkSession.createDataFrame([], CORRELATION_SCHEMA)
    values = [valid_number(df, c) for c in columns]
    means = df.agg(*[F.avg(v) for v in values]).first()
    sums = (_cross_products(df, [v - F.lit(mean or 0.0) for v, mean in zip(values, means)]).groupBy("a", "b")
            .agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")], F.min("low").alias("low"), F.max("high").alias("high")))
    other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("x").alias("y"), F.col("xx").alias("yy"),
                        (F.col("low") < F.col("high")).alias("varies"))
    pairs = sums.join(F.broadcast(other), ["a", "b"])  # one row per pair of columns
    r = F.expr("try_divide(n * xy - x * y, sqrt(n * xx - x * x) * sqrt(n * yy - y * y))")
    names = F.array(*map(F.lit, columns))
    found = pairs.select(
        "a", "b", F.when((F.col("low") < F.col("high")) & F.col("varies"),
                         F.when(F.col("a") == F.col("b"), 1.0).otherwise(r)).alias("r"))
    every = df.sparkSession.createDataFrame([(a, b) for a in range(len(columns)) for b in range(len(columns))],
                                            "a long, b long")
    return every.join(F.broadcast(found), ["a", "b"], "left").select(
        names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), "r")


QUALITY_SCORE_SCHEMA = ("total_rows bigint, total_columns int, duplicate_rows bigint, "
                        "missing_data_percentage double, numerical_columns int, "
                        "categorical_columns int, quality_score int")


def quality_score(df: DataFrame) -> DataFrame:
    """One validation record scoring the table out of 100.

    ``100 - 10`` if any row repeats, ``- 20`` if more than 5% of cells are
    NULL, and a further ``- 30`` above 15%. Duplicates and NULL cells come
    from one grouped pass: grouping by every column yields distinct rows
    with their multiplicity, and NULL counts are weighted by it.
    """
    names = df.columns
    numeric = sum(1 for f in df.schema.fields if is_numeric(f.dataType))
    grouped = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_c"))
    nulls = sum((F.when(F.col(c).isNull(), F.col("_c")).otherwise(0) for c in names), F.lit(0))
    agg = grouped.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                      F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_cells"))
    rows = F.col("total_rows")
    missing = F.when(rows > 0, F.col("null_cells") / (rows * len(names)) * 100)
    dup = rows - F.col("distinct_rows")
    score = (F.lit(100) - F.when(dup > 0, 10).otherwise(0)
             - F.when(missing > 5, 20).otherwise(0)
             - F.when(missing > 15, 30).otherwise(0))
    return agg.select(rows.alias("total_rows"), F.lit(len(names)).alias("total_columns"),
                      dup.alias("duplicate_rows"), missing.alias("missing_data_percentage"),
                      F.lit(numeric).alias("numerical_columns"),
                      F.lit(len(names) - numeric).alias("categorical_columns"),
                      score.cast("int").alias("quality_score"))
