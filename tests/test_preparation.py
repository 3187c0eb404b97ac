import datetime as dt
import json
import os

from regforge.models import training
from regforge.operators import cleaning, preparation, profiling
from regforge.sources.files import read_json_record, sink_json_record


def test_one_whole_row_stays_per_key(spark):
    rows = [(1, "a", 1.0), (1, "b", None), (2, None, 3.0), (2, None, 3.0)]
    df = spark.createDataFrame(rows, "id long, name string, x double")
    kept = [tuple(r) for r in cleaning.dedup_by_key(df, ["id"]).collect()]
    assert sorted(r[0] for r in kept) == [1, 2] and set(kept) <= set(rows)


def test_prepared_features_are_ranked_and_keep_every_clean_row(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start, 7, 20 + i, float(i % 3), None if i == 4 else 2.0 * (20 + i)) for i in range(12)]
    df = spark.createDataFrame(
        rows, "id long, timestamp timestamp, branch_id long, age int, balance double, target double")
    prepared, ranks = preparation.prepare_features(df)
    names = [r.feature for r in ranks]
    assert names[0] == "age" and set(names) == {"age", "age_poly_2", "balance"}   # constants have no correlation
    assert prepared.columns == [*names, "target", "id"] and prepared.count() == 12
    assert prepared.where("id = 4").first().target is None


def test_folds_hold_every_row_once(spark):
    rows = spark.createDataFrame([(i, float(i), 3.0 * i + 1) for i in range(100)], "id long, x double, target double")
    folds = training.cross_validate(training.assemble(rows, ["x"], "target"), "linear_regression",
                                    {"fit_intercept": True})
    assert [f["fold"] for f in folds] == sorted(f["fold"] for f in folds) and len(folds) == 5
    assert sum(f["rows"] for f in folds) == 100
    assert all(abs(f["score"]) < 1e-6 and abs(f["cv_mse_mean"]) < 1e-6 for f in folds)


def test_validation_record_replaces_the_earlier_one(spark, work_dir):
    path = f"{work_dir}/record"
    for rows in ([(1, None)], [(1, 2), (1, 2), (3, 4)]):
        sink_json_record(profiling.quality_score(spark.createDataFrame(rows, "a int, b int")), path)
    record = read_json_record(spark, path, profiling.QUALITY_SCORE_SCHEMA).collect()
    assert len(record) == 1 and (record[0].total_rows, record[0].duplicate_rows) == (3, 1)
    parts = [name for name in os.listdir(path) if name.endswith(".json")]
    assert len(parts) == 1 and json.load(open(f"{path}/{parts[0]}"))["quality_score"] == 90
