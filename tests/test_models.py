import numpy as np
import pytest

from regforge.models import training


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    n = 400
    a = rng.uniform(18, 80, n)
    b = rng.uniform(1e4, 1e5, n)
    y = 5 + 2 * a + 0.001 * b + rng.normal(0, 1, n)
    rows = [(int(i), float(a[i]), float(b[i]), float(y[i])) for i in range(n)]
    rows.append((n, None, 1.0, 3.0))  # an incomplete row
    df = spark.createDataFrame(rows, "id bigint, a double, b double, target double")
    assembled = training.assemble(df, ["a", "b"])
    return df, training.split_assembled(assembled, ["a", "b"]), (a, b, y)


def test_split_is_by_key_and_repeatable(spark, data):
    df, split, _ = data
    flags = training.train_validation_split(df.union(df))
    per_id = flags.groupBy("id").agg({"held_out": "collect_set"}).collect()
    assert all(len(r[1]) == 1 for r in per_id)
    share = flags.filter("held_out").count() / flags.count()
    assert 0.1 < share < 0.3


def test_linear_matches_least_squares(spark, data):
    _, split, _ = data
    model = training.make_estimator("linear_regression", {"fit_intercept": True}).fit(split.train)
    pdf = split.train.select("a", "b", "target").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.a, pdf.b])
    coef, *_ = np.linalg.lstsq(x, pdf.target.to_numpy(), rcond=None)
    got = np.array([model.intercept, *model.coefficients.toArray()])
    assert np.allclose(got, coef, rtol=1e-7, atol=1e-9)


def test_boosting_prefix_losses_equal_shorter_fits(spark, data):
    _, split, _ = data
    trials = training.tune("gradient_boosting", split, grid={
        "stages": [3, 6], "learning_rate": [0.1], "max_depth": [2], "subsample": [0.8]})
    by_stages = {t.setting["stages"]: t.validation_mse for t in trials}
    short = training.make_estimator("gradient_boosting", {
        "stages": 3, "learning_rate": 0.1, "max_depth": 2, "subsample": 0.8}).fit(split.train)
    assert abs(training.holdout_metrics(short, split)["mse"] - by_stages[3]) < 1e-9


def test_boosting_walks_its_shallow_trees_with_the_same_result(spark, data):
    _, split, _ = data
    setting = {"stages": 4, "learning_rate": 0.1, "max_depth": 3, "subsample": 0.8}
    walking = training.make_estimator("gradient_boosting", setting)
    assert not walking.getCacheNodeIds()
    trees = [est.fit(split.train).toDebugString.split("\n", 1)[1]
             for est in (walking, walking.copy().setCacheNodeIds(True))]
    assert trees[0] == trees[1]


def test_tuning_respects_budget_and_flags_best(spark, data):
    _, split, _ = data
    trials = training.tune("linear_regression", split, max_trials=50)
    assert len(trials) == 2
    assert training.best_trial(trials).validation_mse == min(t.validation_mse for t in trials)
    assert {t.params for t in trials} == {"fit_intercept=true", "fit_intercept=false"}


def test_sampled_tuning_refits_winner_on_all_training_rows(spark, data):
    _, split, _ = data
    sample = training.tuning_sample(split, 0.5)
    n_all, n_sample = split.train.count(), sample.train.count()
    assert 0.3 * n_all < n_sample < 0.7 * n_all
    result = training.train_model("linear_regression", split, tuning_fraction=0.5)
    full = training.make_estimator("linear_regression", result.setting).fit(split.train)
    assert abs(result.metrics["mse"] - training.holdout_metrics(full, split)["mse"]) < 1e-9
    assert result.train_rows == n_all
