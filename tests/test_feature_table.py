import pytest

from regforge.sources.feature_table import FeatureTable, FeatureTableError


def test_merge_takes_supplied_values_including_null(spark, work_dir):
    table = FeatureTable(spark, work_dir, "t")
    table.create(spark.createDataFrame([(1, 10), (2, 20)], "id int, v int"))
    table.merge(spark.createDataFrame([(2, None), (3, 30)], "id int, v int"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 10), (2, None), (3, 30)]


def test_merge_is_idempotent_keeps_unsupplied_and_adds_new_columns(spark, work_dir):
    table = FeatureTable(spark, work_dir, "t")
    table.create(spark.createDataFrame([(1, 10, 1.5), (2, 20, 2.5)], "id int, v int, w double"))
    feed = spark.createDataFrame([(2, 21, "x", 1), (2, 22, "y", 2), (4, 40, None, 3)],
                                 "id int, v int, band string, update_id int")
    for _ in range(2):
        table.merge(feed, order=["update_id"], drop=["update_id"])
        rows = {r.id: tuple(r) for r in table.read().collect()}
        assert rows == {1: (1, 10, 1.5, None), 2: (2, 22, 2.5, "y"), 4: (4, 40, None, None)}
    assert table.current_version() == 3


def test_merge_creates_missing_table(spark, work_dir):
    table = FeatureTable(spark, work_dir, "fresh")
    table.merge(spark.createDataFrame([(1, 5)], "id int, v int"))
    assert table.read().count() == 1


@pytest.mark.parametrize("rows", [[(1, 1), (1, 2)], [(None, 1)]])
def test_bad_keys_are_refused_and_nothing_is_written(spark, work_dir, rows):
    table = FeatureTable(spark, work_dir, "bad")
    with pytest.raises(FeatureTableError):
        table.create(spark.createDataFrame(rows, "id int, v int"))
    assert not table.exists()


def test_overwrite_replaces_contents_and_latest_dedups_requests(spark, work_dir):
    table = FeatureTable(spark, work_dir, "t")
    table.create(spark.createDataFrame([(1, 10), (2, 20)], "id int, v int"))
    table.overwrite(spark.createDataFrame([(3, 30)], "id int, v int"))
    assert [tuple(r) for r in table.read().collect()] == [(3, 30)]
    requests = spark.createDataFrame([(3,), (3,), (9,)], "id int")
    assert [tuple(r) for r in table.latest(requests).collect()] == [(3, 30)]
    assert table.read(["v"]).columns == ["id", "v"]


def test_merge_rewrites_only_buckets_with_updated_keys(spark, work_dir):
    table = FeatureTable(spark, work_dir, "t", buckets=8)
    table.create(spark.createDataFrame([(k, k) for k in range(200)], "id long, v int"))
    before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([(7, -7, "new")], "id int, v int, band string"))
    after = set(table.read().inputFiles())
    assert len(before) == len(after) == 8 and len(before & after) == 7
    assert {r.id: (r.v, r.band) for r in table.read().collect()} == {
        k: (-7, "new") if k == 7 else (k, None) for k in range(200)}


def test_earlier_versions_stay_readable_and_unchanged(spark, work_dir):
    table = FeatureTable(spark, work_dir, "t")
    table.create(spark.createDataFrame([(1, 10), (2, 20)], "id int, v int"))
    first = table.at(table.current_version())
    table.merge(spark.createDataFrame([(2, 21)], "id int, v int"))
    table.overwrite(spark.createDataFrame([], "id int, v int"))
    assert table.read().isEmpty() and table.current_version() == 3
    assert sorted(tuple(r) for r in first.read().collect()) == [(1, 10), (2, 20)]
    assert first.latest(spark.createDataFrame([(2,)], "id int")).first().v == 20
    with pytest.raises(FeatureTableError):
        first.overwrite(spark.createDataFrame([(3, 1)], "id int, v int"))
