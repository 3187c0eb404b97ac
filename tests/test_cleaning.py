import math

import pytest

from regforge.operators import cleaning
from regforge.operators.preparation import clean_records


def test_drop_nulls_keeps_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    out = [r.x for r in cleaning.drop_nulls(df, "x").collect()]
    assert len(out) == 2 and any(math.isnan(v) for v in out)


def test_mean_fill_truncates_for_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    assert sorted(r.a for r in cleaning.impute_mean(df, "a").collect()) == [1, 1, 2]


def test_mean_fill_skips_nan_and_keeps_it(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "b double")
    vals = [r.b for r in cleaning.impute_mean(df, "b").collect()]
    assert 2.0 in vals and sum(1 for v in vals if math.isnan(v)) == 1


def test_median_fill_is_observed_lower_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert sorted(r.x for r in cleaning.impute_median(df, "x").collect()) == [1.0, 2.0, 2.0, 3.0, 4.0]


def test_mode_ties_take_smallest_and_ignore_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), (None,)], "c string")
    assert sorted(r.c for r in cleaning.impute_mode(df, "c").collect()) == ["a", "a", "a", "b", "c"]


def test_mode_of_all_null_column_leaves_it(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    assert [r.c for r in cleaning.impute_mode(df, "c").collect()] == [None, None]


def test_constant_of_wrong_type_is_ignored(spark):
    df = spark.createDataFrame([(None, None)], "n int, s string")
    row = cleaning.impute_constant(df, {"n": "x", "s": 5}).first()
    assert row.n is None and row.s is None
    row = cleaning.impute_constant(df, {"n": 3, "s": "x"}).first()
    assert (row.n, row.s) == (3, "x")


@pytest.mark.parametrize("strategy,expected", [
    ({"a": "drop", "b": "mean"}, 10.0),
    ({"b": "mean", "a": "drop"}, 55.0),
])
def test_strategy_order_changes_statistics(spark, strategy, expected):
    df = spark.createDataFrame([(1, 10.0), (None, 100.0), (2, None)], "a int, b double")
    out, fills = cleaning.impute_strategy(df, strategy)
    assert fills.values["b"] == expected
    assert out.filter("a = 2").first().b == expected


def test_iqr_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    out, bounds = cleaning.remove_outliers_iqr(df, ["x"])
    assert bounds["x"] == (-1.0, 7.0)
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_dedup_treats_nan_and_null_as_equal(spark):
    rows = [(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "a"), (1, 2.0, "A")]
    df = spark.createDataFrame(rows, "id int, x double, s string")
    assert cleaning.dedup_rows(df).count() == 3


def test_latest_by_key_prefers_later_load_then_version(spark):
    rows = [(1, 10, 1, "old"), (1, 20, 1, "new"), (2, 5, 1, "v1"), (2, 5, 2, "v2")]
    df = spark.createDataFrame(rows, "id int, loaded_at int, record_version int, tag string")
    out = {r.id: r.tag for r in cleaning.latest_record_per_id(df).collect()}
    assert out == {1: "new", 2: "v2"}
    assert cleaning.latest_record_per_id(df).columns == df.columns


def test_clean_records_has_no_nulls_in_filled_columns(spark, small_dir, work_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_records.parquet")
    out, fit = clean_records(raw, stage_path=f"{work_dir}/distinct")
    nulls = out.selectExpr("count_if(age is null)", "count_if(income is null)",
                           "count_if(category is null)").first()
    assert tuple(nulls) == (0, 0, 0)
    assert out.count() == out.dropDuplicates().count()
    assert set(fit.fills.values) == {"age", "income", "category"}
