from regforge.operators import evaluation as ev

LABELS = [10.0, 20.0, 30.0, 40.0, 50.0]
PREDS = [9.0, 18.0, 27.0, 36.0, 40.0]


def scored(spark):
    return spark.createDataFrame(list(zip(LABELS, PREDS)), "label double, prediction double")


def test_metrics_and_grades(spark):
    r = ev.evaluation_report(scored(spark)).first()
    assert abs(r.mse - 26) < 1e-9 and abs(r.rmse - 5.0990195) < 1e-6 and r.mae == 4
    assert abs(r.r2 - 0.87) < 1e-9 and abs(r.mape - 12) < 1e-9
    assert (r.fit_grade, r.accuracy_grade) == ("Good", "Medium")


def test_residual_moments(spark):
    r = ev.residual_stats(scored(spark)).first()
    assert r.mean == 4 and abs(r.std - 3.1622777) < 1e-6
    assert abs(r.skewness - 1.6970563) < 1e-6 and abs(r.kurtosis - 3.1520000) < 1e-6


def test_constant_residuals_have_zero_moments(spark):
    df = spark.createDataFrame([(float(i), float(i) - 1) for i in range(5)], "label double, prediction double")
    r = ev.residual_stats(df).first()
    assert (r.skewness, r.kurtosis) == (0.0, 0.0)


def test_mape_skips_zero_labels(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 9.0)], "label double, prediction double")
    r = ev.regression_metrics(df).first()
    assert r.zero_labels == 1 and abs(r.mape - 10) < 1e-9


def test_drift_counts_improvements(spark):
    base = spark.createDataFrame([(100.0, 0.90, 8.0)], "mse double, r2 double, mae double")
    cur = spark.createDataFrame([(120.0, 0.88, 7.0)], "mse double, r2 double, mae double")
    rows = {r.metric: r for r in ev.metric_drift(base, cur).collect()}
    assert rows["mse"].drifted and rows["mae"].drifted and not rows["r2"].drifted
    assert abs(rows["mae"].relative_change - 0.125) < 1e-12
    assert all(r.any_drift for r in rows.values())
