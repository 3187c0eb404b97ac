"""As-of lookup: what was known at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regforge.session import materialize


def with_last_known(events: DataFrame, changes: DataFrame, key: str, event_time: str, change_time: str,
                    work_dir: str, order: Sequence[str] = (), name: str = "known") -> DataFrame:
    """Add to every event the last change of its key up to the event's time.

    The change comes as a struct column ``name`` with all of its columns, NULL
    if there was none. Of changes at one time, the greatest by ``order`` is the
    last; a change at the event's very time counts. Events with a NULL key or
    time know nothing.

    Both sides are sorted together by key and time, over the cluster by range,
    so a key with many rows spreads over many tasks. Events look within their
    range first. Those before its first change take the last change of the
    key's earlier ranges, of which each range has one.
    """
    change = F.struct(*[F.col(f"`{c}`") for c in changes.columns])
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    ranks = [f"__rank_{k}" for k in range(len(order))]
    timeline = (
        changes.where(F.col(key).isNotNull() & F.col(change_time).isNotNull())
        .select(F.col(key).alias("__key"), F.col(change_time).alias("__time"), F.lit(0).alias("__kind"),
                *[F.col(c).alias(r) for c, r in zip(order, ranks)], change.alias("__change"))
        .unionByName(events.select(F.col(key).alias("__key"), F.col(event_time).alias("__time"),
                                   F.lit(1).alias("__kind"), event.alias("__event")), allowMissingColumns=True))
    timeline = materialize(timeline.repartitionByRange("__key", "__time", "__kind", *ranks)
                           .withColumn("__range", F.spark_partition_id()), f"{work_dir}/timeline")

    earlier = (Window.partitionBy("__key").orderBy("__range")
               .rowsBetween(Window.unboundedPreceding, -1))
    closing = F.max_by("__change", F.when(F.col("__kind") == 0, F.struct("__time", *ranks)))
    before = (timeline.where("__key is not null").groupBy("__key", "__range").agg(closing.alias("__closing"))
              .select("__key", "__range", F.last("__closing", ignorenulls=True).over(earlier).alias("__before"))
              .where("__before is not null"))

    until_now = (Window.partitionBy("__key", "__range").orderBy("__time", "__kind", *ranks)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = timeline.withColumn("__change", F.last("__change", ignorenulls=True).over(until_now)).where("__kind = 1")
    last = F.when(F.col("__time").isNotNull(), F.coalesce("__change", "__before"))
    return within.join(before, ["__key", "__range"], "left").select("__event.*", last.alias(name))
