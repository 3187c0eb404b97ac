"""Shared beginnings of conversations, as a trie of turns.

Conversations that say the same, turn by turn, first collapse into one
weighted sequence. Each sequence then stands for all its prefixes, and adding
up the sequences' weights per prefix gives the trie's nodes. A node's values
over its whole subtree come from the sequences below it, so no step walks the
trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from regforge.session import materialize, new_work_dir

#: A prefix: its number of turns and a 128-bit hash of them in two halves.
PREFIX = ["depth", "high", "low"]
#: Conversation ids that are joined to one text before a node's list is read.
_IDS_AT_ONCE = 4096


class Trie(NamedTuple):
    """Nodes of a trie, and which conversations end at which node (both keyed by depth, high and low)."""

    nodes: DataFrame
    ends: DataFrame


def _steps(turns: DataFrame) -> DataFrame:
    """Each conversation's prefixes: one row per turn, with the turn's size in bytes.

    A prefix's hash is the exclusive or of one hash per turn and place, so it
    grows turn by turn without keeping earlier texts.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.select("conv_id", "depth", "bytes",
                        F.bit_xor(F.xxhash64("depth", "x", "y")).over(so_far).alias("high"),
                        F.bit_xor(F.xxhash64("y", "depth", "x")).over(so_far).alias("low"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' beginnings.

    ``turns`` has conv_id, turn, role and text. A node is a distinct sequence
    of first turns (role and text); the root has none. Members of a node are
    the conversations that start with it. Nodes have depth, conv_id (the
    smallest member), parent_conv_id (the parent's conv_id, null at the root),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree,
    itself included) and saved_tokens: over the subtree, (members - 1) times
    the bytes of the node's last text, which is what sharing it saves.

    Turns are read in order, null first; turns with one number are ordered by
    their content. Null roles and texts are empty. Rows without a conv_id are
    left out. ``conversations`` (conv_id) adds conversations that may have no
    turn; those end at the root. Without any conversation there are no nodes.
    Other columns are ignored.
    """
    work = new_work_dir(turns.sparkSession, "conversation-trie")
    steps = materialize(_steps(turns), f"{work}/steps")
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last"))
    if conversations is not None:
        last = conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct().join(last, "conv_id", "full")
    root = F.struct(*[F.lit(0).cast("long").alias(name) for name in PREFIX])
    ends = materialize(last.select("conv_id", F.coalesce("last", root).alias("last")).select("conv_id", "last.*"),
                       f"{work}/ends")

    # Whole sequences, each kept as its smallest conversation and weighted by all that equal it.
    sequences = ends.groupBy(PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = materialize(sequences, f"{work}/sequences")
    prefixes = steps.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    prefixes = materialize(prefixes, f"{work}/prefixes")
    longer = prefixes.where("depth < length").select(PREFIX).distinct()
    leaves = sequences.where("depth > 0").join(longer, PREFIX, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A prefix of several sequences belongs to the smallest of them, which counts it once.
    shared = prefixes.groupBy(PREFIX).agg(
        F.min("conv_id").alias("owner"), F.sum("weight").alias("members"), F.count("*").alias("sequences"))
    owned = (prefixes.join(shared.where("sequences > 1").drop("sequences"), PREFIX, "left")
             .join(leaves, "conv_id", "left")
             .withColumn("owner", F.coalesce("owner", "conv_id"))
             .withColumn("own", (F.col("owner") == F.col("conv_id")).cast("long"))
             .withColumn("saved", F.col("own") * (F.coalesce("members", "weight") - 1) * F.col("bytes")))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    from_end = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = materialize(owned.select(
        *PREFIX, "conv_id", "weight", "own", F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.sum("saved").over(from_end).alias("saved"),
        F.coalesce(F.lag("own").over(upwards), F.lit(0)).alias("child"),
        F.lead("owner").over(upwards).alias("parent")), f"{work}/below")

    def long_sum(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long")

    nodes = below.groupBy(PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.sum("weight").alias("n_convs"),
        long_sum("child").alias("n_children"), long_sum("leaf").alias("n_leaves"), long_sum("saved").alias("saved_tokens"))
    everyone = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    nodes = nodes.withColumn("parent_conv_id", F.when(F.col("depth") > 1, F.col("parent_conv_id")).otherwise(
        F.lit(everyone.conv_id).cast("long")))
    if everyone.n_convs:
        top = below.where("depth = 1").agg(long_sum("own"), long_sum("leaf"), long_sum("saved")).first()
        root_node = (0, 0, 0, everyone.conv_id, None, everyone.n_convs, top[0], max(top[1], 1), top[2])
        nodes = nodes.unionByName(turns.sparkSession.createDataFrame([root_node], nodes.schema))
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at one node.

    Returns depth, high, low and ends_sha256 (lower-case hex of the decimal
    ids, numerically ascending and joined by commas). Ids are joined to short
    texts first; one task then reads a node's texts in order, as a stream.
    """
    chunk = F.floor(F.col("conv_id") / _IDS_AT_ONCE)
    chunks = ends.groupBy(*PREFIX, chunk.alias("chunk")).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv_id")), lambda k: k.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * len(PREFIX) + [pa.string()]
        columns = list(zip(*done)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[*PREFIX, "ends_sha256"])

    return (chunks.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "chunk").select(*PREFIX, "ids")
            .mapInArrow(run, "depth long, high long, low long, ends_sha256 string"))
