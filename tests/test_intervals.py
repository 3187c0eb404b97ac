from regforge.operators.intervals import calibrated_intervals


def test_width_is_the_right_error_and_small_groups_have_none(spark, work_dir):
    nan = float("nan")
    rows = [("a", float(k), 0.0) for k in range(1, 20)] + [("b", float(k), 0.0) for k in range(1, 19)]
    rows += [("a", None, 100.0), ("a", nan, nan), ("b", None, 100.0), (None, None, 1.0), ("a", 500.0, nan)]
    df = spark.createDataFrame(rows, "version string, label double, predicted double")
    found = calibrated_intervals(df, "label", "predicted", "version", work_dir).collect()
    assert sorted(((r.version, r.ci_lower, r.ci_upper) for r in found), key=str) == sorted(
        [("a", 81.0, 119.0), ("a", None, None), ("b", None, None), (None, None, None)], key=str)
