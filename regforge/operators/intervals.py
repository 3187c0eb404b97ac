"""Prediction bands sized by the errors that a model really made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regforge.functions.columns import valid_number
from regforge.session import materialize


def calibrated_intervals(df: DataFrame, label: str, prediction: str, group: str, work_dir: str,
                         covered: int = 19, of: int = 20) -> DataFrame:
    """Add ``ci_lower`` and ``ci_upper`` to the rows that still wait for their label.

    A group's band is as wide as the k-th smallest of its ``n`` known absolute
    errors, where k is the least number with ``k / (n + 1) >= covered / of``.
    A label that behaves like the earlier ones then falls inside the band at
    least that often, whatever the model. Without enough errors, or for a
    prediction that is NULL or NaN, the bounds are NULL.

    Errors are counted per distinct value, sorted over the cluster by range
    and summed up inside each range; the totals of earlier ranges are added.
    So no group has to fit into one task.
    """
    label_value, predicted = valid_number(df, label), valid_number(df, prediction)
    errors = (df.select(F.col(group).alias("group"), F.abs(label_value - predicted).alias("error"))
              .where("error is not null").groupBy("group", "error").agg(F.count(F.lit(1)).alias("rows")))
    ranges = materialize(errors.repartitionByRange("group", "error").withColumn("range", F.spark_partition_id()),
                         f"{work_dir}/error-ranges")
    everyone = Window.partitionBy("group")
    earlier = everyone.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("group", "range").agg(F.sum("rows").alias("rows"))
               .select("group", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                       F.sum("rows").over(everyone).alias("n")))
    wanted = F.ceil((F.col("n") + 1) * covered / of)
    up_to = F.sum("rows").over(Window.partitionBy("group", "range").orderBy("error"))
    widths = (ranges.withColumn("up_to", up_to).join(offsets, ["group", "range"])
              .where(F.col("up_to") + F.col("before") >= wanted)
              .groupBy("group").agg(F.min("error").alias("__width")))
    waiting = df.where(label_value.isNull())
    return (waiting.join(widths, waiting[group].eqNullSafe(widths["group"]), "left")
            .select(*df.columns, (predicted - F.col("__width")).alias("ci_lower"),
                    (predicted + F.col("__width")).alias("ci_upper")))
