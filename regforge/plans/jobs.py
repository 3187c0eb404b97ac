"""End-to-end jobs: training and batch scoring.

``run_training`` is the whole training job as a library call: load guard,
cleaning, latest record per id, calendar and squared features, feature
selection, the keyed feature table, a key-hash split, tuning of three model
families on the holdout, selection, and a saved scoring model that carries
its fitted fills and feature list. ``run_batch_scoring`` looks up stored
features for requested ids and writes their predictions.

The ``(spark, data_dir)`` functions at the bottom run these jobs over the
record tables of a data folder, keeping the model registry and the feature
table in a workspace folder derived from that data folder, so that scoring
jobs find the model an earlier training run saved (as a registry's
production stage would).
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.models import training
from regforge.models.scoring import (
    CANDIDATE_STAGE, DEFAULT_STAGE, ModelRegistry, score_batch, scoring_pipeline,
)
from regforge.models.stages import complete_rows_condition
from regforge.operators.cleaning import latest_record_per_id
from regforge.operators.evaluation import evaluation_report
from regforge.operators.features import select_features
from regforge.operators.preparation import (
    DEFAULT_NON_FEATURES, DEFAULT_SQUARED_COLUMNS, clean_records, derive_features,
)
from regforge.operators.profiling import quality_report
from regforge.plans.tables import read_table
from regforge.session import materialize, only_run, workspace_root
from regforge.sources.feature_table import FeatureTable
from regforge.sources.files import sink_json_record, sink_overwrite, validate_schema
from regforge.sources.schemas import RAW_RECORDS, REQUIRED_TRAINING_COLUMNS

FEATURE_TABLE_NAME = "record_features"
#: Features of the records that a candidate was trained on, kept apart from those in production.
CANDIDATE_TABLE_NAME = "candidate_features"

#: A sub-grid of the tuning grids (every value is a grid value) whose fits
#: take seconds rather than minutes on small clusters; the registered jobs
#: use it. ``run_training`` defaults to the full grids and 50 trials.
QUICK_GRIDS = {
    "random_forest": {"num_trees": [100], "max_depth": [10], "min_leaf": [2, 4],
                      "min_split": [2]},
    "gradient_boosting": {"stages": [100], "learning_rate": [0.1, 0.2], "max_depth": [3],
                          "subsample": [1.0]},
    "linear_regression": training.LINEAR_GRID,
}

TRAINING_RESULT_SCHEMA = ("model_type string, mse double, rmse double, mae double, r2 double, "
                          "train_rows bigint, validation_rows bigint, is_best boolean")


@dataclass
class TrainingRun:
    results: list
    best_index: int
    model: PipelineModel
    model_path: str
    features: list
    fills: dict
    bounds: dict
    feature_table: FeatureTable
    run_dir: str
    holdout: DataFrame

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(r.family, r.metrics["mse"], r.metrics["rmse"], r.metrics["mae"],
                 r.metrics["r2"], r.train_rows, r.validation_rows, i == self.best_index)
                for i, r in enumerate(self.results)]
        return spark.createDataFrame(rows, TRAINING_RESULT_SCHEMA)


def run_training(spark: SparkSession, raw: DataFrame, workspace: str,
                 grids: dict | None = None, max_trials: int = 50, parallelism: int = 2,
                 family_parallelism: int = 1, tuning_fraction: float | None = None,
                 target: str = "target", key: str = "id",
                 timestamp_col: str = "timestamp", stage: str = DEFAULT_STAGE,
                 table_name: str = FEATURE_TABLE_NAME) -> TrainingRun:
    """Train, compare and keep the best regressor for ``target``.

    Fills and fences are learned on the cleaned records and saved with the
    model; the three families are tuned and measured on the same key-hash
    holdout; the best (lowest holdout MSE, earlier family on ties) is saved
    under the workspace registry, in ``stage``; the feature rows become a new
    version of the keyed feature table ``table_name``, and the saved model is
    bound to it; a quality report of the cleaned rows and an evaluation report
    of the best model are written as well.
    """
    grids = grids or training.DEFAULT_GRIDS
    run_dir = f"{workspace}/runs/{uuid.uuid4().hex[:12]}"
    validate_schema(raw, REQUIRED_TRAINING_COLUMNS)

    cleaned, fit = clean_records(raw, stage_path=f"{run_dir}/stage/distinct")
    latest = materialize(latest_record_per_id(cleaned), f"{run_dir}/stage/latest")
    sink_overwrite(quality_report(latest), f"{run_dir}/reports/quality")

    derived = derive_features(latest, timestamp_col, DEFAULT_SQUARED_COLUMNS)
    ranks = select_features(derived, target=target, top_k=20,
                            exclude=[key, *DEFAULT_NON_FEATURES])
    features = [r.feature for r in ranks]
    feature_rows = derived.select(*features, target, key)

    table = FeatureTable(spark, f"{workspace}/features", table_name, [key])
    table = table.at(table.overwrite(feature_rows))

    assembled = materialize(training.assemble(feature_rows, features, target),
                            f"{run_dir}/stage/assembled")
    data = training.split_assembled(assembled, features, target, key)
    # The families are independent. Tuning them side by side shares the
    # cluster better, at the price of more tree statistics in memory at once.
    with ThreadPoolExecutor(max_workers=family_parallelism) as pool:
        results = list(pool.map(
            lambda f: training.train_model(f, data, max_trials=max_trials, grid=grids.get(f),
                                           parallelism=parallelism,
                                           tuning_fraction=tuning_fraction),
            training.FAMILIES))
    best = training.select_best(results)

    model = scoring_pipeline(results[best].model, features, fills=fit.fills.values,
                             timestamp_col=timestamp_col, squared=DEFAULT_SQUARED_COLUMNS)
    model_path = ModelRegistry(spark, f"{workspace}/registry").save(
        model, stage=stage, features=table.version)

    holdout = results[best].model.transform(data.holdout)
    report = evaluation_report(holdout, label=target).withColumn(
        "model_type", F.lit(results[best].family))
    sink_json_record(report, f"{run_dir}/reports/evaluation")
    held_out = training.train_validation_split(feature_rows, key=key).where("held_out").where(
        complete_rows_condition(feature_rows, [*features, target])).drop("held_out")
    return TrainingRun(results, best, model, model_path, features, fit.fills.values,
                       fit.bounds, table, run_dir, held_out)


def run_batch_scoring(spark: SparkSession, requests: DataFrame, model: PipelineModel,
                      table: FeatureTable, output_path: str, key: str = "id",
                      run_time: datetime | None = None) -> DataFrame:
    """Score every request row from stored features and overwrite the output.

    Only the key is taken from a request. Each distinct requested key is
    looked up once (a semi join), scored, and joined back to the request
    rows by key, never by position: repeats get the same prediction and
    unknown keys a NULL one. ``prediction_timestamp`` is ``run_time``, by
    default the time of this call. Returns the written output, read back.
    """
    stamp = F.lit(run_time or datetime.now(timezone.utc)).cast("timestamp")
    ids = requests.select(key)
    found = table.latest(ids.distinct())
    scored = score_batch(model, found, keep=[key])
    out = (ids.join(scored, key, "left")
           .select(key, "prediction", stamp.alias("prediction_timestamp")))
    sink_overwrite(out, output_path)
    return spark.read.parquet(output_path)


def with_landed_labels(raw: DataFrame, taken: DataFrame) -> DataFrame:
    """Raw records and the labelled landed ones, mapped by column name."""
    labelled = taken.where("target is not null").withColumn("loaded_at", F.col("arrived_at"))
    return raw.unionByName(labelled.select(*[c for c in raw.columns if c in labelled.columns]), allowMissingColumns=True)


def retrain_on_new_files(spark: SparkSession, raw: DataFrame, taken: DataFrame, workspace: str,
                         **options) -> DataFrame:
    """Train again if files were taken in since the last time.

    ``taken`` has the rows of all files taken in so far, with ``file_name``
    and ``arrived_at``. If any of those files is new, its and all earlier
    labelled rows join ``raw``, and the best model is saved as a candidate:
    scoring goes on with the model in production until the candidate is
    promoted. Otherwise nothing is trained. Returns the summary of the last
    training either way (no rows if there was none). One run at a time.
    """
    log = f"{workspace}/retraining"
    with only_run(spark, f"{log}/lock"):
        runs = spark.read.schema(f"{TRAINING_RESULT_SCHEMA}, run bigint")
        trained = spark.read.schema("file_name string, run bigint")
        folders = [f"{log}/summaries", f"{log}/files"]
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
        before = trained.parquet(folders[1])
        new = materialize(taken.select("file_name").distinct().join(before, "file_name", "left_anti"),
                          f"{log}/new-{uuid.uuid4().hex[:12]}")
        last = runs.parquet(folders[0]).agg(F.max("run")).first()[0] or 0
        if not new.isEmpty():
            last += 1
            options = {"stage": CANDIDATE_STAGE, "table_name": CANDIDATE_TABLE_NAME} | options
            summary = run_training(spark, with_landed_labels(raw, taken), workspace, **options).summary(spark)
            summary.withColumn("run", F.lit(last).cast("bigint")).coalesce(1).write.mode("append").parquet(folders[0])
            new.withColumn("run", F.lit(last).cast("bigint")).write.mode("append").parquet(folders[1])
        return runs.parquet(folders[0]).where(F.col("run") == last).drop("run")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def workspace_for(spark: SparkSession, data_dir: str) -> str:
    """The workspace (registry, feature table, runs) kept for a data folder."""
    digest = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/regforge/workspaces/{digest}"


def training_run(spark: SparkSession, data_dir: str, workspace: str | None = None,
                 **options) -> TrainingRun:
    """Train on the raw records, by default in the workspace that scoring reads."""
    # Checked as stored: reading with a declared schema would add missing columns as NULL.
    validate_schema(read_table(spark, data_dir, "raw_records"), REQUIRED_TRAINING_COLUMNS)
    raw = read_table(spark, data_dir, "raw_records", schema=RAW_RECORDS)
    return run_training(spark, raw, workspace or workspace_for(spark, data_dir), grids=QUICK_GRIDS,
                        **options)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three families on the raw records; one summary row per family."""
    return training_run(spark, data_dir).summary(spark)


def production_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, FeatureTable]:
    """The best model that the training job saved for a data folder, and the
    feature table as that run wrote it, training first when there is none yet."""
    workspace = workspace_for(spark, data_dir)
    registry = ModelRegistry(spark, f"{workspace}/registry")
    staged = registry.staged()
    if staged is None:
        run = training_run(spark, data_dir)
        return run.model, run.feature_table
    return registry.load(), FeatureTable(spark, f"{workspace}/features", FEATURE_TABLE_NAME).at(staged.features)


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every score request, written over the output folder."""
    model, table = production_model(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    output = f"{workspace_for(spark, data_dir)}/outputs/batch_predictions"
    return run_batch_scoring(spark, requests, model, table, output)
