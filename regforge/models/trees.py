"""Forests and boosted trees grown from per-node histograms.

Training rows are binned once: a feature becomes the number of its interval,
one byte per value, in blocks of rows. A level of all trees is then one Spark
job. Each task sums label counts and totals per node, feature and interval with
numpy, one tree at a time, so that the sums it writes to stay in the processor's
cache. The sums are added up in a shuffle keyed by tree, where the best split of
each node is chosen, so that only splits reach the driver. The few sums of a
small level are added up there.

The estimators take the parameters of MLlib's and return its models, so scoring,
saving and importances are MLlib's own.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.session import new_work_dir

#: Rows that a task works on at once.
BLOCK_ROWS = 1 << 18
#: Sums of all tasks up to this size are added up without a shuffle, whose start would take longer.
FEW_BYTES = 16 << 20
#: Sums per feature group that a processor's cache holds.
MOST_CELLS = 1 << 17
#: Steps from the root that are taken by comparing whole columns. Their nodes' numbers fit a byte.
COMPARED_STEPS = 6
#: Boosting stages after which the rows' predictions are stored again, not recomputed.
STORED_EVERY = 4
#: Ranks, in thousandths, at which a feature's values are looked at to place its intervals.
RANKS = [k / 1000 for k in range(1001)]


@dataclass
class Tree:
    """Nodes in the order they were made. The children of node k are ``left[k]``
    and the one after it; a leaf is its own left child and sends no row right."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    #: Count, sum and sum of squares of each node's labels.
    stats: np.ndarray

    @classmethod
    def root(cls) -> Tree:
        return cls(*_leaves(0, 1), np.zeros((3, 1)))

    @property
    def values(self) -> np.ndarray:
        return self.stats[1] / np.maximum(self.stats[0], 1e-300)

    def _reached(self, bins: np.ndarray, node: int, steps: int) -> np.ndarray:
        """The node that each row is in after so many steps from this one; one number if all are in the same."""
        left = int(self.left[node])
        if not steps or left == node:
            return np.uint8(node)
        goes_right = -(bins[self.feature[node]] > int(self.cut[node])).view(np.uint8)  # all bits or none
        a, b = (self._reached(bins, child, steps - 1) for child in (left, left + 1))
        return a ^ ((a ^ b) & goes_right)

    def nodes(self, bins: np.ndarray, steps: int, rows: np.ndarray | None = None) -> np.ndarray:
        """The node that each row, or each of the given ones, is in after so many steps from the root.

        Comparing a whole column per node is much faster than looking up each row's
        node, as long as nodes are few."""
        node, n = self._reached(bins, 0, min(steps, COMPARED_STEPS)), bins.shape[1]
        node = np.broadcast_to(node, n) if rows is None else np.broadcast_to(node, n).take(rows)
        if steps <= COMPARED_STEPS:
            return node
        rows, flat = np.arange(n) if rows is None else rows, bins.ravel()
        for _ in range(COMPARED_STEPS, steps):
            right = flat.take(self.feature.take(node) * n + rows) > self.cut.take(node)
            node = self.left.take(node) + right
        return node

    def grow(self, active: np.ndarray, split: tuple, last: bool) -> np.ndarray:
        """Split the active nodes where a split was found; returns the new nodes."""
        stats, feature, cut, gain, left = split
        self.stats[:, active] = stats
        won = gain > 0
        parents, first = active[won], len(self.left)
        self.feature[parents], self.cut[parents], self.gain[parents] = feature[won], cut[won], gain[won]
        self.left[parents] = first + 2 * np.arange(len(parents))
        new = _leaves(first, 2 * len(parents))
        self.feature, self.cut, self.left, self.gain = (
            np.concatenate(pair) for pair in zip((self.feature, self.cut, self.left, self.gain), new))
        children = np.stack([left[:, won], stats[:, won] - left[:, won]], axis=2).reshape(3, -1)
        self.stats = np.concatenate([self.stats, children], axis=1)
        return np.arange(first, len(self.left)) if not last else np.arange(0)


def _leaves(first: int, n: int) -> tuple:
    return (np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.arange(first, first + n), np.full(n, -1.0))


# --------------------------------------------------------------------------
# Binned rows
# --------------------------------------------------------------------------

def thresholds(values: list[float], max_bins: int) -> np.ndarray:
    """Upper ends of a feature's intervals, all but the last: between all distinct
    values if they are few, else so that intervals hold about equally many rows."""
    distinct = np.unique(values)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return between
    ranks = np.arange(1, max_bins) * (len(values) - 1) // max_bins
    at = np.searchsorted(distinct, np.asarray(values)[ranks])
    return between[np.unique(at[at < len(between)])]


def _binned(batches: Iterator[pa.RecordBatch], ends: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    kind = np.min_scalar_type(max(map(len, ends), default=0))
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(ends))
            bins = np.stack([np.searchsorted(e, x[:, k]).astype(kind) for k, e in enumerate(ends)])
            y = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([bins.tobytes()], pa.binary()),
                                              pa.array([y.astype(float).tobytes()], pa.binary())], ["bins", "y"])


def _blocks(rows: Iterable, features: int, kind: np.dtype) -> Iterator[tuple]:
    """(bins by feature, labels, predictions so far), joined to blocks of a good size."""
    held, n = [], 0
    for row in rows:
        y = np.frombuffer(row.y)
        held.append((np.frombuffer(row.bins, kind).reshape(features, -1), y))
        n += len(y)
        if n >= BLOCK_ROWS:
            yield np.concatenate([b for b, _ in held], axis=1), np.concatenate([y for _, y in held]), np.zeros(n)
            held, n = [], 0
    if held:
        yield np.concatenate([b for b, _ in held], axis=1), np.concatenate([y for _, y in held]), np.zeros(n)


@dataclass
class BinnedRows:
    """Stored blocks of binned rows, spread evenly, and the thresholds of each feature."""

    blocks: RDD
    ends: list[np.ndarray]


def binned_rows(dataset: DataFrame, features: str, label: str, max_bins: int) -> BinnedRows:
    flat = dataset.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    first = flat.first()
    if first is None:
        raise ValueError("no rows to train on")
    columns = flat.select(*[F.col("x")[k].alias(f"x{k}") for k in range(len(first.x))])
    ends = [thresholds(v, max_bins) for v in columns.approxQuantile(columns.columns, RANKS, 0.0005)]
    kind = np.min_scalar_type(max(map(len, ends), default=0))
    rows = flat.mapInArrow(partial(_binned, ends=ends), "bins binary, y binary")
    spread = rows.repartition(dataset.sparkSession.sparkContext.defaultParallelism)
    blocks = spread.rdd.mapPartitions(partial(_blocks, features=len(ends), kind=kind))
    return BinnedRows(blocks.persist(StorageLevel.MEMORY_AND_DISK), ends)


# --------------------------------------------------------------------------
# Growing a level
# --------------------------------------------------------------------------

@dataclass
class Draw:
    """How often each row counts in a tree: all once, a share of them, or drawn with replacement."""

    rate: float
    replace: bool
    seed: int

    @cached_property
    def drawn(self) -> np.ndarray:
        """The count for each of 65,536 equally likely numbers."""
        counts = np.arange(12)
        chance = (np.exp(-self.rate) * self.rate ** counts / np.cumprod(np.maximum(counts, 1.0)) if self.replace
                  else np.array([1 - self.rate, self.rate]))
        return np.searchsorted(np.cumsum(chance)[:-1], (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

    def weights(self, n: int, tree: int, block: tuple) -> np.ndarray | None:
        if self.rate >= 1 and not self.replace:
            return None
        rng = np.random.default_rng([self.seed & 0xFFFFFFFF, tree, *block])
        return self.drawn.take(rng.integers(0, 1 << 16, n, np.uint16))


def _joint(bins: np.ndarray, nodes: int, max_bins: int) -> list[tuple]:
    """Features in groups, with a column that numbers each combination of their intervals.

    One pass over the rows then serves a group, as long as its combinations are few."""
    size = next((k for k in (3, 2) if nodes * max_bins ** k <= MOST_CELLS), 1)
    groups = [range(k, min(k + size, len(bins))) for k in range(0, len(bins), size)]
    if size == 1:
        return [(group, bins[group[0]]) for group in groups]
    columns = []
    for group in groups:
        column = bins[group[0]].astype(np.uint32)
        for k in group[1:]:
            column = column * np.uint32(max_bins) + bins[k]
        columns.append((group, column))
    return columns


def _sums(blocks: Iterable, trees: dict, depth: int, last: bool, max_bins: int, draw: Draw, added: list) -> Iterator[tuple]:
    """Per tree: label counts, sums and sums of squares by feature, active node and interval.

    Squares are only needed in total, which any one feature gives, and at the last
    level for the leaves."""
    sums, part = {}, TaskContext.get().partitionId()
    for number, (bins, y, predicted) in enumerate(blocks):
        everyone = np.arange(len(y))
        joint = _joint(bins, max(len(active) for _, active in trees.values()), max_bins)
        if added is not None:
            y = _residuals(bins, y, predicted, added)
        for tree, (grown, active) in trees.items():
            weights = draw.weights(len(y), tree, (part, number))
            rows = everyone if weights is None else np.flatnonzero(weights > 0)
            slot = np.full(len(grown.left), -1)
            slot[active] = np.arange(len(active))
            slot = slot.take(grown.nodes(bins, depth, None if weights is None else rows))
            if len(active) < 1 << depth:
                inside = slot >= 0
                rows, slot = rows[inside], slot[inside]
            whole = len(rows) == len(y)
            label = y if whole else y.take(rows)
            w = None if weights is None else weights.take(rows).astype(float)
            wy = label if w is None else w * label
            powers = w, wy, wy * label
            if tree not in sums:
                sums[tree] = np.zeros((3 if last else 2, len(bins), len(active) * max_bins)), np.zeros(len(active))
            total, squares = sums[tree]
            squares += np.bincount(slot, powers[2], len(active))
            for together, column in joint:
                shape = len(active), *[max_bins] * len(together)
                cells = math.prod(shape)
                at = slot * (cells // len(active)) + (column if whole else column.take(rows))
                for power in range(len(total)):
                    found = np.bincount(at, powers[power], cells).reshape(shape)
                    for axis, k in enumerate(together, 1):
                        others = tuple(a for a in range(1, len(shape)) if a != axis)
                        total[power, k] += found.sum(axis=others).ravel()
    yield from sums.items()


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def _best_splits(sums: tuple, min_rows: int, min_gain: float, max_bins: int) -> tuple:
    """Per node: label statistics, and the feature, interval, gain and left side of its best split."""
    total, squares = sums
    below = total.reshape(*total.shape[:2], -1, max_bins).cumsum(axis=3)
    n, s = below[:2, 0, :, -1]
    left_n, left_s = below[:2, :, :, :-1]
    right_n, right_s = n[:, None] - left_n, s[:, None] - left_s
    fits = (left_n >= max(min_rows, 1)) & (right_n >= max(min_rows, 1))
    score = np.where(fits, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1), -np.inf)
    score = score.transpose(1, 0, 2).reshape(len(n), -1)
    best, nodes = score.argmax(axis=1), np.arange(len(n))
    feature, cut = np.divmod(best, max_bins - 1)
    gain = (score[nodes, best] - s ** 2 / np.maximum(n, 1)) / np.maximum(n, 1)
    # What is left of a difference of equal numbers is no gain.
    gain[~(gain > np.maximum(min_gain, 1e-14 * squares / np.maximum(n, 1)))] = -1
    left = np.zeros((3, len(n)))
    left[:len(below)] = below[:, feature, nodes, cut]
    return np.stack([n, s, squares]), feature, cut, gain, left


def grow(blocks: RDD, features: int, params: dict, draw: Draw, numbers: Iterable[int], added: list | None = None) -> list[Tree]:
    """Trees grown level by level over all rows.

    ``added`` has the boosting steps to take into account beyond the stored
    predictions; without it the labels themselves are learned."""
    trees = {k: Tree.root() for k in numbers}
    active = {k: np.arange(1) for k in trees}
    bins = params["maxBins"]
    min_gain = params["minInfoGain"] if params["maxDepth"] else math.inf
    for depth in range(max(1, params["maxDepth"])):
        last = depth >= params["maxDepth"] - 1
        todo = [k for k in trees if len(active[k])]
        while todo:
            # As many trees at once as their sums fit the memory of a task.
            size = np.cumsum([len(active[k]) * features * bins * 8 * (3 if last else 2) for k in todo])
            now = max(1, int(np.searchsorted(size, params["maxMemoryInMB"] << 20, side="right")))
            group, todo = {k: (trees[k], active[k]) for k in todo[:now]}, todo[now:]
            sums = blocks.mapPartitions(partial(_sums, trees=group, depth=depth, last=last, max_bins=bins, draw=draw, added=added))
            best = partial(_best_splits, min_rows=params["minInstancesPerNode"], min_gain=min_gain, max_bins=bins)
            if size[now - 1] * blocks.getNumPartitions() <= FEW_BYTES:
                added_up = {}
                for k, part in sums.collect():
                    added_up[k] = _added(added_up[k], part) if k in added_up else part
                splits = [(k, best(total)) for k, total in added_up.items()]
            else:
                splits = sums.reduceByKey(_added, min(len(group), blocks.getNumPartitions())).mapValues(best).collect()
            for k, split in splits:
                active[k] = trees[k].grow(active[k], split, last)
    return list(trees.values())


# --------------------------------------------------------------------------
# Boosting
# --------------------------------------------------------------------------

def _predictions(bins: np.ndarray, predicted: np.ndarray, added: list) -> np.ndarray:
    for tree, weight, depth in added:
        predicted = predicted + (weight * tree.values).take(tree.nodes(bins, depth))
    return predicted


def _residuals(bins: np.ndarray, y: np.ndarray, predicted: np.ndarray, added: list) -> np.ndarray:
    """The negative gradient of the squared error."""
    return 2 * (y - _predictions(bins, predicted, added))


def _stored(block: tuple, added: list) -> tuple:
    bins, y, predicted = block
    return bins, y, _predictions(bins, predicted, added)


def boost(blocks: RDD, features: int, params: dict, draw: Draw) -> tuple[list[Tree], list[float]]:
    """Trees that each learn what the ones before them left, and their weights."""
    trees, weights, added, given = [], [], [], blocks
    for stage in range(params["maxIter"]):
        before = None
        if len(added) == STORED_EVERY:
            before, blocks = blocks, blocks.map(partial(_stored, added=added)).persist(StorageLevel.MEMORY_AND_DISK)
            added = []
        trees += grow(blocks, features, params, draw, [stage], added if stage else None)
        weights.append(params["stepSize"] if stage else 1.0)
        added = [*added, (trees[-1], weights[-1], params["maxDepth"])]
        if before not in (None, given):
            before.unpersist()
    if blocks is not given:
        blocks.unpersist()
    return trees, weights


# --------------------------------------------------------------------------
# MLlib estimators and models
# --------------------------------------------------------------------------

_NODE = pa.struct([
    ("id", pa.int32()), ("prediction", pa.float64()), ("impurity", pa.float64()),
    ("impurityStats", pa.list_(pa.float64())), ("rawCount", pa.int64()), ("gain", pa.float64()),
    ("leftChild", pa.int32()), ("rightChild", pa.int32()),
    ("split", pa.struct([("featureIndex", pa.int32()), ("leftCategoriesOrThreshold", pa.list_(pa.float64())),
                         ("numCategories", pa.int32())]))])


def _node_rows(tree: Tree, ends: list[np.ndarray]) -> list[dict]:
    rows = []
    columns = (tree.feature, tree.cut, tree.left, tree.gain, tree.values, *tree.stats)
    for k, (feature, cut, left, gain, value, n, s, squares) in enumerate(zip(*(c.tolist() for c in columns))):
        inner = left != k
        rows.append({
            "id": k, "prediction": value, "impurity": max(0.0, squares / n - value * value) if n else 0.0,
            "impurityStats": [n, s, squares], "rawCount": int(n), "gain": gain,
            "leftChild": left if inner else -1, "rightChild": left + 1 if inner else -1,
            "split": {"featureIndex": feature if inner else -1, "numCategories": -1,
                      "leftCategoriesOrThreshold": [float(ends[feature][cut])] if inner else []}})
    return rows


def _as_model(spark: SparkSession, estimator, kind: type, trees: list[Tree], weights: list[float], ends: list[np.ndarray]):
    """The trees as an MLlib model, by way of its saved form."""
    path = new_work_dir(spark, "trees")

    def described(name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": f"{name}_{uuid.uuid4().hex[:12]}", **more})

    params = {"paramMap": {p.name: v for p, v in estimator._paramMap.items()},
              "defaultParamMap": {p.name: v for p, v in estimator._defaultParamMap.items()}}
    whole = described(kind.__name__, **params, numFeatures=len(ends), numTrees=len(trees))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    one = [described("DecisionTreeRegressionModel", paramMap={}, defaultParamMap={}) for _ in trees]
    spark.createDataFrame([*zip(range(len(trees)), one, weights)], "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
    nodes = [_node_rows(tree, ends) for tree in trees]
    spark.createDataFrame(pa.table({
        "treeID": pa.array([k for k, rows in enumerate(nodes) for _ in rows], pa.int32()),
        "nodeData": pa.array([row for rows in nodes for row in rows], _NODE)})).write.parquet(f"{path}/data")
    return kind.load(path)


def _params(estimator) -> dict:
    return {p.name: v for p, v in estimator.extractParamMap().items()}


class _Histograms:
    """Fits on rows that are binned for one fit, or once for several."""

    def binned(self, dataset: DataFrame) -> BinnedRows:
        params = _params(self)
        return binned_rows(dataset, params["featuresCol"], params["labelCol"], params["maxBins"])

    def _fit(self, dataset: DataFrame):
        binned = self.binned(dataset)
        try:
            return self.fit_binned(dataset.sparkSession, binned)
        finally:
            binned.blocks.unpersist()


class HistogramForest(_Histograms, RandomForestRegressor):
    """A random forest whose trees consider all features at every split."""

    def fit_binned(self, spark: SparkSession, binned: BinnedRows) -> RandomForestRegressionModel:
        params, ends = _params(self), binned.ends
        draw = Draw(params["subsamplingRate"], params["bootstrap"], params["seed"])
        trees = grow(binned.blocks, len(ends), params, draw, range(params["numTrees"]))
        return _as_model(spark, self, RandomForestRegressionModel, trees, [1.0] * len(trees), ends)


class HistogramBoosting(_Histograms, GBTRegressor):
    """Gradient-boosted trees with squared loss."""

    def fit_binned(self, spark: SparkSession, binned: BinnedRows) -> GBTRegressionModel:
        params, ends = _params(self), binned.ends
        trees, weights = boost(binned.blocks, len(ends), params, Draw(params["subsamplingRate"], False, params["seed"]))
        return _as_model(spark, self, GBTRegressionModel, trees, weights, ends)
