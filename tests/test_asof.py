"""The last known change, against a search through all changes."""
import random

import pytest

from regforge.operators.asof import with_last_known


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_last_change_of_a_key_that_spans_many_tasks(spark, work_dir, coalesced):
    pick = random.Random(7)
    # Most rows belong to key 1. Its changes come early, so later ranges hold none of their own.
    keys = [1] * 12 + [2, 3, None]
    changes = [(pick.choice(keys), pick.choice([None, *range(100, 220)]), n, pick.choice([None, "x", "y"]))
               for n in range(150)]
    events = [(n, pick.choice(keys), pick.choice([None, *range(90, 1000)])) for n in range(900)]
    events += events[:5]

    def known(key, time):
        fits = [c for c in changes if key is not None and c[0] == key and None not in (c[1], time) and c[1] <= time]
        return max(fits, key=lambda c: c[1:3], default=None)

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    try:
        found = with_last_known(
            spark.createDataFrame(events, "n int, key int, at int"),
            spark.createDataFrame(changes, "key int, at int, number int, note string"),
            "key", "at", "at", work_dir, ["number"]).collect()
        ranges = spark.read.parquet(f"{work_dir}/timeline").where("__key = 1").select("__range").distinct().count()
    finally:
        spark.conf.set(setting, earlier)
    assert coalesced == "true" or ranges > 1
    assert sorted(((r.n, r.known and tuple(r.known)) for r in found), key=repr) == sorted(
        ((n, known(key, time)) for n, key, time in events), key=repr)


def test_without_changes_or_events(spark, work_dir):
    events = spark.createDataFrame([(1, 5)], "key int, at int")
    changes = spark.createDataFrame([], "key int, at int")
    assert [tuple(r) for r in with_last_known(events, changes, "key", "at", "at", f"{work_dir}/a").collect()] == [(1, 5, None)]
    assert with_last_known(events.limit(0), changes, "key", "at", "at", f"{work_dir}/b").count() == 0
