import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from regforge.models import training, trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (600, 3))
    y = 3.0 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(0, 0.1, 600)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, target double")
    return training.assemble(df.repartition(3), ["a", "b", "c"]).select("features", "target").cache()


def _shape(model):
    return model.toDebugString.split("\n", 1)[1]


def _close(one, other, rows):
    pairs = one.transform(rows).withColumnRenamed("prediction", "p")
    pairs = other.transform(pairs).select(F.max(F.abs(F.col("p") - F.col("prediction")))).first()
    return pairs[0] < 1e-9


def test_a_tree_over_all_rows_is_the_one_mllib_grows(rows):
    setting = {"labelCol": "target", "numTrees": 1, "bootstrap": False, "maxDepth": 5, "minInstancesPerNode": 4,
               "featureSubsetStrategy": "all", "seed": 1}
    ours, theirs = trees.HistogramForest(**setting).fit(rows), RandomForestRegressor(**setting).fit(rows)
    assert _close(ours, theirs, rows)
    assert np.allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray())


def test_boosted_trees_are_the_ones_mllib_grows(rows):
    setting = {"labelCol": "target", "maxIter": 10, "maxDepth": 3, "stepSize": 0.2, "seed": 1}
    ours, theirs = trees.HistogramBoosting(**setting).fit(rows), GBTRegressor(**setting).fit(rows)
    assert _close(ours, theirs, rows)
    assert ours.treeWeights == theirs.treeWeights


def test_little_memory_and_shuffled_sums_change_no_tree(rows, monkeypatch):
    forest = trees.HistogramForest(labelCol="target", numTrees=12, maxDepth=7, seed=1, maxMemoryInMB=256)
    whole = _shape(forest.fit(rows))
    monkeypatch.setattr(trees, "FEW_BYTES", 0)
    assert _shape(forest.copy().setMaxMemoryInMB(0).fit(rows)) == whole


def test_rows_are_drawn_with_replacement():
    drawn = trees.Draw(1.0, True, 7).weights(100_000, 0, (0, 0))
    assert abs(drawn.mean() - 1) < 0.02 and abs(drawn.var() - 1) < 0.03
    assert trees.Draw(0.8, False, 7).weights(100_000, 0, (0, 0)).mean() == pytest.approx(0.8, abs=0.01)


def test_intervals_hold_equal_shares_or_single_values():
    assert trees.thresholds([0, 0, 1, 5], 32).tolist() == [0.5, 3.0]
    ends = trees.thresholds([float(v) for v in range(1001)], 4)
    assert ends.tolist() == [250.5, 500.5, 750.5]


def test_no_depth_means_the_mean(rows):
    model = trees.HistogramForest(labelCol="target", numTrees=1, bootstrap=False, maxDepth=0).fit(rows)
    mean = rows.agg(F.avg("target")).first()[0]
    assert model.transform(rows).first().prediction == pytest.approx(mean)


def test_rows_reach_the_same_nodes_by_columns_and_one_by_one():
    rng = np.random.default_rng(3)
    bins, tree = rng.integers(0, 32, (4, 500)).astype(np.uint8), trees.Tree.root()
    active = np.arange(1)
    for depth in range(9):
        n = len(active)
        gain = np.where(rng.random(n) < 0.9, 1.0, -1.0) if depth else np.ones(n)
        active = tree.grow(active, (np.ones((3, n)), rng.integers(0, 4, n), rng.integers(0, 31, n), gain, np.ones((3, n))), False)
    for steps in (0, 3, 6, 9):
        walked = []
        for row in bins.T:
            node = 0
            for _ in range(steps):
                node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
            walked.append(node)
        assert tree.nodes(bins, steps).tolist() == walked
        assert tree.nodes(bins, steps, np.arange(0, 500, 7)).tolist() == walked[::7]


def test_tuning_bins_rows_once_and_scores_a_forest_once(rows, monkeypatch):
    split = training.SplitData(rows, rows, ["a", "b", "c"])
    calls = []
    for module, name in ((trees, "binned_rows"), (training, "holdout_metrics")):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, real=real, name=name: calls.append(name) or real(*a))
    grid = {"num_trees": [3], "max_depth": [3], "min_leaf": [2, 4], "min_split": [2]}
    trained = training.train_model("random_forest", split, grid=grid)
    assert sorted(calls) == ["binned_rows", "holdout_metrics", "holdout_metrics"]
    assert trained.metrics["mse"] == min(t.validation_mse for t in trained.trials)
