"""Training, tuning, model selection and cross-validation of MLlib models.

Rows never leave Spark: the design matrix is a ``DataFrame`` with an
assembled vector column, fits are distributed (least squares by MLlib, trees
by :mod:`regforge.models.trees`), and holdout scoring is one aggregate per
fit. The split is by key hash (:func:`regforge.functions.hashing.held_out`),
so it is repeatable across runs and partitionings and keeps repeats of one
key on one side.

Tuning tries distinct grid settings in a seeded order, up to a trial budget.
Two settings that configure MLlib identically share one fit, and boosting
settings that differ only in the number of stages share one fit too: stage
``m`` of a boosted model depends only on the stages before it, so the loss
of every shorter prefix is read from the longest fit with
``evaluateEachIteration``.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.functions.hashing import fold_of, held_out, key_uniform
from regforge.models.stages import complete_rows_condition
from regforge.models.trees import BinnedRows, HistogramBoosting, HistogramForest
from regforge.operators.evaluation import metric_aggregates

FAMILIES = ("random_forest", "gradient_boosting", "linear_regression")

#: Random-forest grid: trees, depth, minimum rows per leaf, minimum rows to split.
FOREST_GRID = {
    "num_trees": [100, 200, 300],
    "max_depth": [10, 20, 30],
    "min_leaf": [1, 2, 4],
    "min_split": [2, 5, 10],
}
#: Gradient-boosting grid: stages, learning rate, depth, row subsample.
BOOSTING_GRID = {
    "stages": [100, 200, 300],
    "learning_rate": [0.01, 0.1, 0.2],
    "max_depth": [3, 5, 7],
    "subsample": [0.8, 0.9, 1.0],
}
#: Linear least squares: with or without an intercept.
LINEAR_GRID = {"fit_intercept": [True, False]}

DEFAULT_GRIDS = {
    "random_forest": FOREST_GRID,
    "gradient_boosting": BOOSTING_GRID,
    "linear_regression": LINEAR_GRID,
}

FEATURES_VECTOR = "features"
SEED = 42


# --------------------------------------------------------------------------
# Settings
# --------------------------------------------------------------------------

def grid_settings(grid: dict) -> list[dict]:
    """All settings of a grid, in grid order."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def trial_settings(grid: dict, max_trials: int = 50, seed: int = SEED) -> list[dict]:
    """Up to ``max_trials`` distinct settings in a seeded random order."""
    settings = grid_settings(grid)
    random.Random(seed).shuffle(settings)
    return settings[:max_trials]


def format_params(setting: dict) -> str:
    """``name=value`` pairs, names sorted, comma-separated."""
    def text(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        return repr(v) if isinstance(v, float) else str(v)
    return ",".join(f"{k}={text(setting[k])}" for k in sorted(setting))


def mllib_params(family: str, setting: dict) -> dict:
    """Map a grid setting onto MLlib parameters.

    MLlib has no minimum split size; a node with fewer than ``2 * leaf`` rows
    cannot be split into two leaves of ``leaf`` rows, so the split minimum is
    carried by ``minInstancesPerNode = max(min_leaf, ceil(min_split / 2))``.
    Every split considers all features (no random feature subsets).
    """
    if family == "random_forest":
        return {
            "numTrees": int(setting["num_trees"]),
            "maxDepth": int(setting["max_depth"]),  # MLlib refuses more than 30
            "minInstancesPerNode": max(int(setting["min_leaf"]),
                                       math.ceil(int(setting["min_split"]) / 2)),
            "featureSubsetStrategy": "all",
            "seed": SEED,
        }
    if family == "gradient_boosting":
        return {
            "maxIter": int(setting["stages"]),
            "stepSize": float(setting["learning_rate"]),
            "maxDepth": int(setting["max_depth"]),
            "subsamplingRate": float(setting["subsample"]),
            "lossType": "squared",
            "seed": SEED,
        }
    if family == "linear_regression":
        return {"fitIntercept": bool(setting["fit_intercept"]), "regParam": 0.0,
                "elasticNetParam": 0.0, "solver": "normal"}
    raise ValueError(f"unknown model family: {family}")


def _megabytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def heap_megabytes(spark: SparkSession) -> int:
    """Heap of one executor (the driver in local mode), from the session's settings."""
    conf = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    return _megabytes(conf.get("spark.driver.memory" if local else "spark.executor.memory",
                               "1g"))


def tree_memory_budget(spark: SparkSession | None = None) -> int:
    """Per-task memory (MB) for tree split statistics.

    Each task keeps the statistics of a group of trees; with every
    task slot of an executor doing so at once, the budget is the executor
    heap split over four times its task slots (room for concurrent fits and
    the merged statistics), between 32 and MLlib's default
    of 256 MB.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return 256
    local = spark.sparkContext.master.startswith("local")
    heap = heap_megabytes(spark)
    slots = spark.sparkContext.defaultParallelism if local else int(
        spark.sparkContext.getConf().get("spark.executor.cores", "1"))
    return max(32, min(256, heap // (4 * max(1, slots))))


def make_estimator(family: str, setting: dict, label: str = "target",
                   features: str = FEATURES_VECTOR, prediction: str = "prediction"):
    params = mllib_params(family, setting)
    cls = {"random_forest": HistogramForest, "gradient_boosting": HistogramBoosting,
           "linear_regression": LinearRegression}[family]
    est = cls(featuresCol=features, labelCol=label, predictionCol=prediction)
    if family != "linear_regression":
        # Size the per-task split statistics to the executor heap.
        params = {**params, "maxMemoryInMB": tree_memory_budget()}
    return est.setParams(**params)


# --------------------------------------------------------------------------
# Design matrix and split
# --------------------------------------------------------------------------

def assemble(df: DataFrame, features: Sequence[str], target: str = "target") -> DataFrame:
    """Rows with every feature and the target present (NULL and NaN excluded),
    with the features assembled into one vector column."""
    complete = df.filter(complete_rows_condition(df, [*features, target]))
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR).transform(complete)


@dataclass
class SplitData:
    """Training and holdout rows with an assembled feature vector."""

    train: DataFrame
    holdout: DataFrame
    features: list
    target: str = "target"
    key: str = "id"
    _counts: tuple | None = field(default=None, repr=False)

    def counts(self) -> tuple[int, int, float]:
        """Training rows, holdout rows, population variance of holdout labels."""
        if self._counts is None:
            t = self.train.agg(F.count(F.lit(1))).first()[0]
            h = self.holdout.agg(F.count(F.lit(1)), F.var_pop(F.col(self.target))).first()
            self._counts = (int(t), int(h[0]), h[1])
        return self._counts


def split_assembled(assembled: DataFrame, features: Sequence[str], target: str = "target",
                    key: str = "id", seed: int = SEED, holdout_share: float = 0.2,
                    ) -> SplitData:
    flagged = assembled.withColumn("_held_out", held_out(F.col(key), seed, holdout_share))
    train = flagged.filter(~F.col("_held_out")).drop("_held_out")
    holdout = flagged.filter(F.col("_held_out")).drop("_held_out")
    return SplitData(train=train, holdout=holdout, features=list(features),
                     target=target, key=key)


def train_validation_split(df: DataFrame, key: str = "id", seed: int = SEED,
                           holdout_share: float = 0.2) -> DataFrame:
    """``held_out`` flag per row, true for about ``holdout_share`` of keys."""
    return df.withColumn("held_out", held_out(F.col(key), seed, holdout_share))


# --------------------------------------------------------------------------
# Fitting and holdout scoring
# --------------------------------------------------------------------------

def holdout_metrics(model, data: SplitData) -> dict:
    """``mse, rmse, mae, r2`` of a fitted model on the holdout rows."""
    scored = model.transform(data.holdout)
    aggs = metric_aggregates(data.target, "prediction")
    row = scored.agg(*[aggs[k].alias(k) for k in ("n", "mse", "rmse", "mae", "r2")]).first()
    return row.asDict()


@dataclass
class Trial:
    family: str
    trial: int
    setting: dict
    validation_mse: float
    validation_r2: float | None
    model: object = None
    #: All holdout metrics, where the fit was scored with exactly this setting.
    metrics: dict | None = None

    @property
    def params(self) -> str:
        return format_params(self.setting)


def _fit_group(family: str, group: list[dict], data: SplitData, binned: BinnedRows | None) -> list[tuple]:
    """Fit one MLlib configuration and score every setting that maps to it.

    Per setting: MSE, R², and the model with all its metrics if they are this setting's own.
    Tree families take the training rows ``binned``."""
    def fit(setting: dict):
        estimator = make_estimator(family, setting, label=data.target)
        return estimator.fit_binned(data.train.sparkSession, binned) if binned else estimator.fit(data.train)

    if family == "gradient_boosting":
        longest = max(group, key=lambda s: s["stages"])
        model = fit(longest)
        losses = model.evaluateEachIteration(data.holdout, "squared")
        _, _, var = data.counts()
        out = []
        for s in group:
            mse = float(losses[int(s["stages"]) - 1])
            r2 = 1 - mse / var if var else None
            out.append((s, mse, r2, model if s is longest else None, None))
        return out
    model = fit(group[0])
    m = holdout_metrics(model, data)
    return [(s, m["mse"], m["r2"], model, m) for s in group]


def tune(family: str, data: SplitData, max_trials: int = 50, grid: dict | None = None,
         seed: int = SEED, parallelism: int = 2, keep_best_model: bool = False) -> list[Trial]:
    """Try up to ``max_trials`` distinct settings; score each on the holdout.

    Independent fits are submitted from a small thread pool so that several
    Spark jobs share the cluster at once. With ``keep_best_model`` the best
    trial keeps its fitted model (when its fit produced exactly that
    setting); every other model is released as soon as it is scored.
    """
    grid = grid or DEFAULT_GRIDS[family]
    settings = trial_settings(grid, max_trials=max_trials, seed=seed)
    groups: dict[str, list[dict]] = {}
    for s in settings:
        params = mllib_params(family, s)
        if family == "gradient_boosting":
            params.pop("maxIter")
        groups.setdefault(json.dumps(params, sort_keys=True), []).append(s)
    order = {format_params(s): i for i, s in enumerate(settings)}
    results: dict[str, tuple] = {}
    best_key, best_model = None, None
    # Trees of all settings grow from the same intervals.
    estimator = make_estimator(family, settings[0], label=data.target)
    binned = estimator.binned(data.train) if hasattr(estimator, "binned") else None
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for scored in pool.map(lambda g: _fit_group(family, g, data, binned), groups.values()):
                for s, mse, r2, model, metrics in scored:
                    key = format_params(s)
                    results[key] = (mse, r2, metrics)
                    rank = (math.inf if mse is None else mse, order[key])
                    if best_key is None or rank < (results[best_key][0], order[best_key]):
                        best_key, best_model = key, model
    finally:
        if binned:
            binned.blocks.unpersist()
    trials = []
    for i, s in enumerate(settings, start=1):
        key = format_params(s)
        mse, r2, metrics = results[key]
        model = best_model if (keep_best_model and key == best_key) else None
        trials.append(Trial(family, i, s, mse, r2, model, metrics))
    return trials


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Lowest holdout MSE; ties go to the earlier trial."""
    return min(trials, key=lambda t: (math.inf if t.validation_mse is None
                                      else t.validation_mse, t.trial))


@dataclass
class TrainedModel:
    family: str
    setting: dict
    model: object
    metrics: dict
    train_rows: int
    validation_rows: int
    trials: list

    @property
    def params(self) -> str:
        return format_params(self.setting)


def tuning_sample(data: SplitData, fraction: float, seed: int = SEED) -> SplitData:
    """The same split with a key-hash ``fraction`` of the training rows.

    The holdout stays whole, so every trial is measured on the same rows as
    the final model; only the trial fits see fewer rows.
    """
    keep = key_uniform(F.col(data.key), f"tuning-{seed}") < F.lit(fraction)
    return SplitData(train=data.train.filter(keep), holdout=data.holdout,
                     features=data.features, target=data.target, key=data.key)


def train_model(family: str, data: SplitData, max_trials: int = 50,
                grid: dict | None = None, parallelism: int = 2,
                tuning_fraction: float | None = None) -> TrainedModel:
    """Tune one family, refit its best setting on training rows only, and
    measure the refit on the holdout.

    With ``tuning_fraction``, the trials are fitted on that key-hash share
    of the training rows (for tables where dozens of full-size fits are out
    of reach) and only the winning setting is fitted on all of them.
    """
    tuned_on = data if tuning_fraction is None else tuning_sample(data, tuning_fraction)
    trials = tune(family, tuned_on, max_trials=max_trials, grid=grid, parallelism=parallelism,
                  keep_best_model=tuning_fraction is None)
    best = best_trial(trials)
    # The tuning fit of the best setting already is a fit on all training
    # rows with the same seed; refit only when no such model was kept.
    model = best.model or make_estimator(family, best.setting, label=data.target).fit(data.train)
    # Scoring a large forest takes about as long as growing it, so a kept model's metrics are kept too.
    metrics = (best.metrics if best.model else None) or holdout_metrics(model, data)
    train_rows, validation_rows, _ = data.counts()
    return TrainedModel(family, best.setting, model, metrics, train_rows,
                        validation_rows, trials)


def select_best(models: Sequence[TrainedModel]) -> int:
    """Index of the lowest holdout MSE; ties go to the earlier model."""
    return min(range(len(models)), key=lambda i: (models[i].metrics["mse"], i))


# --------------------------------------------------------------------------
# Cross-validation and importances
# --------------------------------------------------------------------------

def cross_validate(assembled: DataFrame, family: str, setting: dict, target: str = "target",
                   key: str = "id", folds: int = 5, seed: int = SEED) -> list[dict]:
    """Per-fold negative MSE plus the mean and population std of fold MSEs.

    A row's fold is its key hash modulo ``folds``, so repeats of a key share
    a fold and the folds do not depend on partitioning.
    """
    with_fold = assembled.withColumn("_fold", fold_of(F.col(key), folds, seed))
    rows = []
    for k in range(folds):
        train = with_fold.filter(F.col("_fold") != k)
        test = with_fold.filter(F.col("_fold") == k)
        model = make_estimator(family, setting, label=target).fit(train)
        aggs = metric_aggregates(target, "prediction")
        m = model.transform(test).agg(aggs["n"].alias("n"), aggs["mse"].alias("mse")).first()
        rows.append({"fold": k, "rows": int(m["n"]), "mse": m["mse"]})
    mses = [r["mse"] for r in rows]
    mean = sum(mses) / len(mses)
    std = math.sqrt(sum((m - mean) ** 2 for m in mses) / len(mses))
    return [{"fold": r["fold"], "rows": r["rows"], "score": -r["mse"],
             "cv_mse_mean": mean, "cv_mse_std": std} for r in rows]


def feature_importances(model, features: Sequence[str]) -> list[tuple[str, float, int]]:
    """``(feature, importance, rank)`` for a tree model; empty for others.

    Importances are MLlib's, normalised to sum to 1; rank 1 is the largest,
    ties ordered by feature name.
    """
    if not hasattr(model, "featureImportances"):
        return []
    values = model.featureImportances.toArray()
    pairs = sorted(zip(features, (float(v) for v in values)), key=lambda p: (-p[1], p[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(pairs)]
