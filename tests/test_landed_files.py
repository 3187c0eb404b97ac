import datetime as dt
import random

from regforge.operators.drift import distribution_drift


def t(day):
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def test_distance_equals_comparison_of_all_values(spark, work_dir):
    rng = random.Random(5)
    odd = [None, float("nan"), 0.0, 0.0]
    base = [rng.gauss(0, 1) for _ in range(300)] + odd
    cur = [rng.gauss(0.5, 2) for _ in range(200)] + odd * 10
    frames = [spark.createDataFrame([(v, 7) for v in side], "x double, same int") for side in (base, cur)]
    got = {r.feature: r for r in distribution_drift(*frames, ["x", "same"], work_dir).collect()}

    low = float("-inf")
    sides = [[low if v is None or v != v else v for v in side] for side in (base, cur)]
    share = lambda side, v: sum(x <= v for x in side) / len(side)
    expected = max(abs(share(sides[0], v) - share(sides[1], v)) for v in sides[0] + sides[1])
    assert abs(got["x"].distance - expected) < 1e-12 and got["x"].drifted
    for side, mean, missing in ((sides[0], got["x"].baseline_mean, got["x"].baseline_missing),
                                (sides[1], got["x"].current_mean, got["x"].current_missing)):
        known = [v for v in side if v != low]
        assert abs(mean - sum(known) / len(known)) < 1e-9
        assert abs(missing - (1 - len(known) / len(side))) < 1e-12
    assert got["same"].distance == 0 and not got["same"].drifted


def test_drift_against_an_empty_table_is_unknown(spark, work_dir):
    base = spark.createDataFrame([(1.0,)], "x double")
    row = distribution_drift(base, base.where("false"), ["x"], work_dir).first()
    assert (row.baseline_mean, row.current_mean, row.distance, row.drifted) == (1.0, None, None, None)
