"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from regforge.session import materialize, new_work_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Alternates two steps until nothing changes: every node first hands its
    least neighbour to its larger neighbours, then to its smaller ones. Each
    step is a grouped minimum joined back, so no component gathers in one
    task, and chains shorten by a constant factor each time. Nodes without a
    link to another node are absent from the result.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    edges = materialize(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u <> v").distinct(), f"{work}/0")
    state, step = _state(edges), 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = (both.join(least, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u")
        step += 1
        edges = materialize(
            smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v")
            .unionByName(least.select("u", F.col("least").alias("v"))).distinct(),
            f"{work}/{step}")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())
