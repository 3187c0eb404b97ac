"""Modelling and scoring jobs: split, fit, tune, select, cross-validate,
explain, and score with the saved model."""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files as resource_files

from pyspark.sql import DataFrame, SparkSession

from regforge.models import scoring, training
from regforge.models.stages import FillMissing
from regforge.operators.preparation import clean_records as clean_operator
from regforge.operators.preparation import prepare_features
from regforge.plans.jobs import QUICK_GRIDS, production_model, training_run, workspace_for
from regforge.plans.promotion import promote_if_better
from regforge.plans.tables import read_table
from regforge.session import materialize, new_work_dir

#: Forest setting (grid values) used where one fitted forest is enough.
FOREST_SETTING = {"num_trees": 100, "max_depth": 10, "min_leaf": 4, "min_split": 10}
#: Boosting settings for the boosting job: two stage counts share one fit
#: per learning rate.
BOOSTING_GRID = {"stages": [100, 200], "learning_rate": [0.1, 0.2], "max_depth": [3],
                 "subsample": [1.0]}


@dataclass
class Prepared:
    rows: DataFrame
    data: training.SplitData
    fills: dict
    features: list


def _cleaned(spark: SparkSession, data_dir: str, work: str):
    raw = read_table(spark, data_dir, "raw_records")
    return clean_operator(raw, stage_path=f"{work}/distinct")


def prepared_split(spark: SparkSession, data_dir: str, label: str) -> Prepared:
    """Cleaned, feature-prepared rows, assembled, written once, and split."""
    work = new_work_dir(spark, label)
    cleaned, fit = _cleaned(spark, data_dir, work)
    rows, ranks = prepare_features(cleaned)
    features = [r.feature for r in ranks]
    assembled = materialize(training.assemble(rows, features, "target"), f"{work}/assembled")
    return Prepared(rows, training.split_assembled(assembled, features, "target", "id"),
                    fit.fills.values, features)


# --------------------------------------------------------------------------
# Linear baseline and split
# --------------------------------------------------------------------------

def _fit_age_income(spark: SparkSession, data_dir: str):
    """Least squares ``target ~ age + income`` on the training side of the clean
    records, with the split data and the fills."""
    cleaned, fit = _cleaned(spark, data_dir, new_work_dir(spark, "clean-split-fit"))
    features = ["age", "income"]
    assembled = training.assemble(cleaned, features, "target")
    data = training.split_assembled(assembled, features, "target", "id")
    model = training.make_estimator("linear_regression", {"fit_intercept": True}).fit(data.train)
    return model, data, fit.fills.values


def clean_split_fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well age and income predict the target once records are clean.

    Distinct rows, fitted fills, income and age fences; a key-hash 80/20
    split; least squares ``target ~ age + income`` on the training side;
    RMSE and R² on the holdout. Only rows with a target take part.
    """
    model, data, _ = _fit_age_income(spark, data_dir)
    m = training.holdout_metrics(model, data)
    train_rows, validation_rows, _ = data.counts()
    coef = model.coefficients.toArray()
    row = (train_rows, validation_rows, float(model.intercept), float(coef[0]),
           float(coef[1]), m["rmse"], m["r2"])
    schema = ("train_rows bigint, validation_rows bigint, intercept double, coef_age double, "
              "coef_income double, rmse double, r2 double")
    return spark.createDataFrame([row], schema)


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new best model and promote it if it beats a simple one in production.

    The model in production is least squares on age and income. Both models
    score the same held-out records, which neither was trained on. Scoring
    jobs find the winner under the workspace's ``promotion/registry``.
    """
    workspace = f"{workspace_for(spark, data_dir)}/promotion"
    registry = scoring.ModelRegistry(spark, f"{workspace}/registry")
    regressor, _, fills = _fit_age_income(spark, data_dir)
    registry.save(scoring.scoring_pipeline(regressor, ["age", "income"], fills, timestamp_col=None))
    run = training_run(spark, data_dir, workspace, stage=scoring.CANDIDATE_STAGE)
    return promote_if_better(registry, run.holdout)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a repeatable 80/20 holdout flag by id (seed 42)."""
    work = new_work_dir(spark, "split")
    cleaned, _ = _cleaned(spark, data_dir, work)
    return training.train_validation_split(cleaned.select("id"))


def train_linear_regression(spark: SparkSession, data_dir: str,
                            fit_intercept: bool = True) -> DataFrame:
    """Least-squares coefficients on the prepared training rows."""
    prep = prepared_split(spark, data_dir, "linear")
    model = training.make_estimator("linear_regression",
                                    {"fit_intercept": fit_intercept}).fit(prep.data.train)
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(c)) for f, c in zip(prep.features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


# --------------------------------------------------------------------------
# Trees and tuning
# --------------------------------------------------------------------------

def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of random forests fitted with grid settings."""
    prep = prepared_split(spark, data_dir, "forest")
    trials = training.tune("random_forest", prep.data, grid=QUICK_GRIDS["random_forest"])
    rows = [(t.setting["num_trees"], t.setting["max_depth"], t.setting["min_leaf"],
             t.setting["min_split"], t.validation_mse, t.validation_r2) for t in trials]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, min_leaf int, "
                                       "min_split int, validation_mse double, "
                                       "validation_r2 double")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of boosted trees fitted with grid settings."""
    prep = prepared_split(spark, data_dir, "boosting")
    trials = training.tune("gradient_boosting", prep.data, grid=BOOSTING_GRID)
    rows = [(t.setting["stages"], float(t.setting["learning_rate"]), t.setting["max_depth"],
             float(t.setting["subsample"]), t.validation_mse, t.validation_r2) for t in trials]
    return spark.createDataFrame(rows, "stages int, learning_rate double, max_depth int, "
                                       "subsample double, validation_mse double, "
                                       "validation_r2 double")


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials of each family's grid, scored on the holdout, best flagged."""
    prep = prepared_split(spark, data_dir, "tuning")
    rows = []
    for family in training.FAMILIES:
        trials = training.tune(family, prep.data, grid=QUICK_GRIDS[family])
        best = training.best_trial(trials)
        rows += [(family, t.trial, t.params, t.validation_mse, t is best) for t in trials]
    return spark.createDataFrame(rows, "model_type string, trial int, params string, "
                                       "validation_mse double, is_best boolean")


def train_model(spark: SparkSession, data_dir: str,
                model_type: str = "random_forest") -> DataFrame:
    """Tune one family, refit its best setting on training rows, and report."""
    prep = prepared_split(spark, data_dir, "train-model")
    result = training.train_model(model_type, prep.data, grid=QUICK_GRIDS[model_type])
    path = new_work_dir(spark, "train-model") + f"/{model_type}"
    scoring.scoring_pipeline(result.model, prep.features, prep.fills,
                             squared=("age", "income", "tenure_months")).write().save(path)
    m = result.metrics
    row = (model_type, result.params, result.train_rows, result.validation_rows,
           m["mse"], m["rmse"], m["mae"], m["r2"])
    return spark.createDataFrame([row], "model_type string, params string, train_rows bigint, "
                                        "validation_rows bigint, mse double, rmse double, "
                                        "mae double, r2 double")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tuned families compared on holdout MSE; the best is saved."""
    prep = prepared_split(spark, data_dir, "select-best")
    results = [training.train_model(f, prep.data, grid=QUICK_GRIDS[f])
               for f in training.FAMILIES]
    best = training.select_best(results)
    model = scoring.scoring_pipeline(results[best].model, prep.features, prep.fills,
                                     squared=("age", "income", "tenure_months"))
    scoring.ModelRegistry(spark, new_work_dir(spark, "select-best")).save(model)
    rows = [(r.family, r.metrics["mse"], i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "model_type string, mse double, is_best boolean")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated MSE of linear least squares with intercept."""
    work = new_work_dir(spark, "cross-validate")
    cleaned, _ = _cleaned(spark, data_dir, work)
    rows, ranks = prepare_features(cleaned)
    features = [r.feature for r in ranks]
    assembled = materialize(training.assemble(rows, features, "target"), f"{work}/assembled")
    folds = training.cross_validate(assembled, "linear_regression", {"fit_intercept": True})
    return spark.createDataFrame(
        [(r["fold"], r["rows"], r["score"], r["cv_mse_mean"], r["cv_mse_std"]) for r in folds],
        "fold int, rows bigint, score double, cv_mse_mean double, cv_mse_std double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of a forest fitted on the prepared training rows."""
    prep = prepared_split(spark, data_dir, "importance")
    model = training.make_estimator("random_forest", FOREST_SETTING).fit(prep.data.train)
    rows = training.feature_importances(model, prep.features)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


# --------------------------------------------------------------------------
# Scoring with the saved model
# --------------------------------------------------------------------------

def _cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _cleaned(spark, data_dir, new_work_dir(spark, "score-input"))
    return cleaned


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved best model's prediction for every cleaned record."""
    model, _ = production_model(spark, data_dir)
    return scoring.score_batch(model, _cleaned_records(spark, data_dir), keep=["id"])


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records scored by a model saved under name and stage, reloaded."""
    model, _ = production_model(spark, data_dir)
    registry = scoring.ModelRegistry(spark, new_work_dir(spark, "saved-model"))
    registry.save(model, scoring.MODEL_NAME, scoring.DEFAULT_STAGE)
    loaded = registry.load(scoring.MODEL_NAME, scoring.DEFAULT_STAGE)
    return scoring.score_batch(loaded, _cleaned_records(spark, data_dir), keep=["id"])


def score_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features of each requested id, scored once per id."""
    model, table = production_model(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    found = table.latest(requests.select("id").distinct())
    return scoring.score_batch(model, found, keep=["id"])


def score_with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a forest with the spread of its trees, for every holdout
    row; NULL where a feature is missing."""
    prep = prepared_split(spark, data_dir, "interval")
    forest = training.make_estimator("random_forest", FOREST_SETTING).fit(prep.data.train)
    model = scoring.scoring_pipeline(forest, prep.features, prep.fills, timestamp_col=None)
    holdout = training.train_validation_split(prep.rows).where("held_out")
    return scoring.score_with_interval(model, holdout, keep=["id"])


def apply_fitted_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming records with NULLs filled by the fills saved with the model."""
    model, _ = production_model(spark, data_dir)
    fill = next(s for s in model.stages if isinstance(s, FillMissing))
    incoming = read_table(spark, data_dir, "incoming_records")
    return fill.transform(incoming)



# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

def clean_split_fit_linear_sql() -> str:
    """Reference SQL of the clean, split and linear-fit job."""
    return (resource_files("regforge.plans") / "clean_split_fit_linear.sql").read_text()


def train_validation_split_sql() -> str:
    """Reference SQL of the key-hash split of the cleaned records."""
    return (resource_files("regforge.plans") / "train_validation_split.sql").read_text()
