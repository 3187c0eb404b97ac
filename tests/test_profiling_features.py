import datetime as dt

from regforge.operators import features, profiling


def test_quality_report_of_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = profiling.quality_report(df).collect()
    assert [(r.null_count, r.null_percentage, r.total_rows) for r in rows] == [(0, None, 0)] * 2


def test_histogram_extremes(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,), (float("nan"),)], "x double")
    rows = {r.bin: r["count"] for r in profiling.histogram(df, ["x"], bins=30).collect()}
    assert rows == {1: 1, 30: 1}


def test_histogram_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(3,), (3,)], "x int")
    rows = profiling.histogram(df, ["x"]).collect()
    assert [(r.bin, r["count"], r.lower, r.upper) for r in rows] == [(1, 2, 3.0, 3.0)]


def _score(spark, nulls, cells=100, dup=False):
    rows = [(i, None if i < nulls else i) for i in range(cells // 2)]
    if dup:
        rows.append(rows[-1])
    return profiling.quality_score(spark.createDataFrame(rows, "a int, b int")).first()


def test_quality_score_thresholds(spark):
    assert _score(spark, 5).quality_score == 100
    assert _score(spark, 8).quality_score == 80
    assert _score(spark, 16).quality_score == 50
    assert _score(spark, 0, dup=True).quality_score == 90


def test_correlation_constant_and_null_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)],
                               "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in profiling.correlation_matrix(df).collect()}
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert abs(r[("a", "b")] - r[("b", "a")]) < 1e-15 and 0.98 < r[("a", "b")] <= 1.0


def test_time_features_sunday_and_null(spark):
    ts = dt.datetime(2024, 1, 7, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "timestamp timestamp")
    rows = features.time_features(df).collect()
    assert (rows[0].dayofweek, rows[0].hour, rows[0].quarter, rows[0].year) == (1, 0, 1, 2024)
    assert rows[1].year is None


def test_interaction_does_not_overflow(spark):
    df = spark.createDataFrame([(100000, 100000)], "a int, b int")
    assert features.interaction_features(df, [("a", "b")]).first().a_b_interaction == 1e10


def test_group_stats_one_row_group_and_null_key(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", 2.0), ("y", 4.0), (None, 3.0), (None, 5.0)],
                               "g string, v double")
    out = {(r.g, r.v): r for r in features.group_stat_features(df, ["g"], ["v"]).collect()}
    assert out[("x", 1.0)].v_g_std is None
    assert out[(None, 3.0)].v_g_mean == 4.0 and out[(None, 5.0)].v_g_max == 5.0


def test_select_features_skips_constant_and_text(spark):
    rows = [(float(i), 1.0, "t", float(2 * i + (i % 3))) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, k double, s string, target double")
    ranks = features.select_features(df, "target", exclude=[])
    assert [r.feature for r in ranks] == ["x"]


def test_utc_hour_where_session_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moments = spark.sql("SELECT explode(array(timestamp'2024-11-03 05:30:00Z', timestamp'2024-11-03 06:30:00Z')) AS timestamp")
        assert sorted(r.hour for r in features.time_features(moments).collect()) == [5, 6]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_group_statistics_leave_rows_where_they_are(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (1, None, 3.0), (None, "a", 5.0)], "g long, h string, v double")
    out = features.group_stat_features(rows, ["g", "h"], ["v"])
    assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.v, r.v_g_mean, r.v_h_mean) for r in out.collect()) == [(1.0, 2.0, 3.0), (3.0, 2.0, 3.0), (5.0, 5.0, 3.0)]
