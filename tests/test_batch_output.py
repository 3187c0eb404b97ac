import datetime as dt

import pytest

from regforge.sources.batch_output import BatchOutput


@pytest.fixture
def rows(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(b, day + dt.timedelta(days=7 * b), f"{b}-{v}") for b in range(12) for v in "xx"] + [(5, None, "no time")],
        "batch_id long, scored_at timestamp, v string")


def contents(df):
    return sorted((r.batch_id, str(r.scored_at), r.v) for r in df.collect())


def test_appending_a_batch_again_changes_nothing(rows, spark, work_dir):
    output = BatchOutput(spark, work_dir)
    with pytest.raises(FileNotFoundError):
        output.read()
    output.append(rows.where("batch_id < 3"))
    for batch in (2, 3, 7, 3):
        output.append(rows.where(f"batch_id = {batch}"))
    output.append(rows)
    output.append(rows.where("false"))
    assert contents(output.read()) == contents(rows)


def test_rows_stay_the_same_before_during_and_after_compaction(rows, spark, work_dir, monkeypatch):
    output = BatchOutput(spark, work_dir)
    for batch in range(10):
        output.append(rows.where(f"batch_id = {batch}"))
    reading, expected = output.read(), contents(rows.where("batch_id < 10"))

    commit = output._commit

    def commit_late(*entry):  # another batch arrives while files are merged
        assert contents(BatchOutput(spark, work_dir).read()) == expected
        BatchOutput(spark, work_dir).append(rows.where("batch_id = 10"))
        commit(*entry)

    monkeypatch.setattr(output, "_commit", commit_late)
    report = {str(r.month): r for r in output.compact().collect()}
    monkeypatch.undo()
    january = report["2024-01-01"]
    assert (january["rows"], january.batches, january.files_before, january.files_after) == (10, 5, 5, 1)
    assert contents(reading) == expected
    output.append(rows)
    assert contents(output.read()) == contents(rows)
    assert output.replaced_folders()


def test_compacting_again_rewrites_nothing(rows, spark, work_dir):
    output = BatchOutput(spark, work_dir)
    output.append(rows, part=rows.batch_id)
    output.compact()
    files = sorted(output.read().inputFiles())
    assert all(r.files_before == r.files_after == 1 for r in output.compact().collect())
    assert sorted(output.read().inputFiles()) == files


def test_unfinished_appends_stay_unseen(rows, spark, work_dir, monkeypatch):
    output = BatchOutput(spark, work_dir)
    output.append(rows.where("batch_id = 0"))
    monkeypatch.setattr(output, "_commit", lambda *entry: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        output.append(rows)
    monkeypatch.undo()
    assert contents(output.read()) == contents(rows.where("batch_id = 0"))
    output.append(rows)
    assert contents(output.read()) == contents(rows)
