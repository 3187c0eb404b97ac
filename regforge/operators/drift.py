"""How far the distributions of columns have moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regforge.functions.columns import valid_number
from regforge.session import materialize


def _value_counts(df: DataFrame, columns: Sequence[str], own: str, other: str) -> DataFrame:
    values = df.select(*[valid_number(df, c).alias(c) for c in columns])
    return (values.unpivot([], list(columns), "feature", "value")
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias(own))
            .withColumn(other, F.lit(0).cast("bigint")))


def distribution_drift(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                       work_dir: str, threshold: float = 0.1) -> DataFrame:
    """Means, missing shares and distribution distance of numerical columns.

    ``distance`` is the largest difference, over all values v, between the two
    tables' shares of rows up to v (the Kolmogorov-Smirnov distance). NULL and
    NaN count as one value below every number. ``drifted`` means a distance
    over ``threshold``. Where a table has no rows, its shares, the distance
    and the flag are NULL.

    Rows are first counted per distinct value. Those counts are sorted over
    the cluster by range and summed up inside each range; the totals of the
    earlier ranges are then added. So no column has to fit into one task.
    """
    counts = (_value_counts(baseline, columns, "base", "cur")
              .unionByName(_value_counts(current, columns, "cur", "base"))
              .groupBy("feature", "value").agg(F.sum("base").alias("base"), F.sum("cur").alias("cur")))
    counts = materialize(counts, f"{work_dir}/value-counts")
    ranges = materialize(counts.repartitionByRange("feature", "value")
                         .withColumn("range", F.spark_partition_id()), f"{work_dir}/value-ranges")

    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("feature", "range").agg(F.sum("base").alias("b"), F.sum("cur").alias("c"))
    offsets = totals.select("feature", "range",
                            F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("base_before"),
                            F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("cur_before"),
                            F.sum("b").over(feature).alias("base_rows"),
                            F.sum("c").over(feature).alias("cur_rows"))
    up_to = Window.partitionBy("feature", "range").orderBy("value")
    summed = ranges.withColumns({"base_up_to": F.sum("base").over(up_to),
                                 "cur_up_to": F.sum("cur").over(up_to)})

    def share(rows: str, before: str, total: str):
        return F.try_divide(F.col(rows) + F.col(before), F.col(total))

    def mean(rows: str):
        known = F.when(F.col("value").isNotNull(), F.col(rows))
        return F.try_divide(F.sum(F.when(known > 0, F.col("value") * known)), F.sum(known))

    def missing(rows: str, total: str):
        absent = F.sum(F.when(F.col("value").isNull(), F.col(rows)).otherwise(0))
        return F.try_divide(absent, F.first(total))

    gap = F.abs(share("base_up_to", "base_before", "base_rows") - share("cur_up_to", "cur_before", "cur_rows"))
    return (summed.join(offsets, ["feature", "range"]).groupBy("feature")
            .agg(mean("base").alias("baseline_mean"), mean("cur").alias("current_mean"),
                 missing("base", "base_rows").alias("baseline_missing"),
                 missing("cur", "cur_rows").alias("current_missing"),
                 F.max(gap).alias("distance"))
            .withColumn("drifted", F.col("distance") > threshold))
