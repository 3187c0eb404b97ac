"""Laws of the end-to-end jobs over the sf0.001 tables."""
import math

import pytest
from pyspark.sql import functions as F
from regforge.plans import jobs
from regforge.plans.tables import read_table
from regforge.sources.schemas import RAW_RECORDS


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    raw = read_table(spark, small_dir, "raw_records", schema=RAW_RECORDS)
    workspace = str(tmp_path_factory.mktemp("workspace"))
    return jobs.run_training(spark, raw, workspace, grids=jobs.QUICK_GRIDS)


def test_training_summary_laws(spark, run):
    rows = run.summary(spark).collect()
    assert [r.model_type for r in rows] == ["random_forest", "gradient_boosting",
                                            "linear_regression"]
    assert sum(r.is_best for r in rows) == 1
    best = min(range(3), key=lambda i: (rows[i].mse, i))
    assert rows[best].is_best
    assert len({(r.train_rows, r.validation_rows) for r in rows}) == 1
    for r in rows:
        assert abs(r.rmse - math.sqrt(r.mse)) < 1e-9
        share = r.validation_rows / (r.train_rows + r.validation_rows)
        assert abs(share - 0.2) < 0.05
    assert rows[best].r2 >= rows[2].r2


def test_batch_scoring_laws(spark, small_dir, run, tmp_path):
    requests = read_table(spark, small_dir, "score_requests")
    out = jobs.run_batch_scoring(spark, requests, run.model, run.feature_table,
                                 str(tmp_path / "out"))
    assert out.count() == requests.count()
    per_id = out.groupBy("id").agg(F.countDistinct(F.coalesce("prediction", F.lit(-1.0)))
                                   .alias("n"))
    assert per_id.filter("n > 1").count() == 0
    assert out.select("prediction_timestamp").distinct().count() == 1
    known = run.feature_table.read().select("id")
    unknown = out.join(known, "id", "left_anti")
    assert unknown.filter(F.col("prediction").isNotNull()).count() == 0
    pairs = lambda df: sorted((r.id, r.prediction) for r in df.collect())
    first = pairs(out)  # read before the rerun replaces the folder
    again = jobs.run_batch_scoring(spark, requests, run.model, run.feature_table,
                                   str(tmp_path / "out"))
    assert pairs(again) == first


def test_retraining_needs_a_new_file(spark, monkeypatch, tmp_path):
    trained = []

    class Run:
        def summary(self, spark):
            row = ("linear_regression", 1.0, 1.0, 1.0, 0.5, 8, len(trained), True)
            return spark.createDataFrame([row], jobs.TRAINING_RESULT_SCHEMA)

    def run_training(spark, rows, workspace, **options):
        trained.append(rows.count())
        return Run()

    monkeypatch.setattr(jobs, "run_training", run_training)
    raw = spark.createDataFrame([(1, 2.0, None)], "id long, target double, notes string")
    taken = spark.createDataFrame([(2, 3.0, "f1"), (3, None, "f1"), (4, 1.0, "f2")], "id long, target double, file_name string")
    taken = taken.withColumn("arrived_at", F.current_timestamp())
    again = lambda rows: jobs.retrain_on_new_files(spark, raw, rows, str(tmp_path)).collect()
    assert [r.validation_rows for r in again(taken.where("file_name = 'f1'"))] == [1]
    assert [r.validation_rows for r in again(taken.where("file_name = 'f1'"))] == [1]
    assert [r.validation_rows for r in again(taken)] == [2]
    assert trained == [2, 3]
    (tmp_path / "retraining" / "lock").touch()
    with pytest.raises(RuntimeError):
        again(taken)
