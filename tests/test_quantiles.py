import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regforge.operators.quantiles import discrete_quantiles, target_rank


def brute(values, p):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    return vals[target_rank(p, len(vals)) - 1]


def test_lower_median_of_four_is_second_value(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    assert discrete_quantiles(df, {"x": [0.5]})["x"] == [2]


def test_nan_and_null_are_skipped(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,), (2.0,)], "x double")
    assert discrete_quantiles(df, {"x": [0.25, 0.5, 0.75]})["x"] == [1.0, 2.0, 3.0]


def test_all_null_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert discrete_quantiles(df, {"x": [0.5]})["x"] == [None]


@pytest.mark.parametrize("steps", [1 << 16, 50, 4])
def test_exact_against_sorting_with_ties_and_refinement(spark, steps):
    rng = random.Random(7)
    values = [rng.choice([0.0, 0.0, 5.5]) if rng.random() < 0.2 else rng.gauss(100, 30)
              for _ in range(3000)]
    ints = [rng.randint(-5, 40) for _ in range(3000)]
    df = spark.createDataFrame(list(zip(values, ints)), "v double, k int")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = discrete_quantiles(df, {"v": probs, "k": probs}, steps=steps)
    assert got["v"] == [brute(values, p) for p in probs]
    assert got["k"] == [brute(ints, p) for p in probs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=60),
       st.sampled_from([0.25, 0.5, 0.75]))
def test_property_matches_brute_force(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    assert discrete_quantiles(df, {"x": [p]}, steps=5)["x"] == [brute(values, p)]


def test_extreme_values_and_other_types(spark):
    reals = [float("inf"), float("-inf"), 1.7e308, -1.7e308, 5e-324, 0.0, -0.0, 1.0, 1.0000000000000002, None]
    wholes = [2**63 - 1, -2**63, 2**53, 2**53 + 1, 0, -1, 1, 7, 7, None]
    rows = [(r, w, None if w is None else Decimal(w % 1000) / 100) for r, w in zip(reals, wholes)]
    df = spark.createDataFrame(rows, "r double, w bigint, m decimal(10,2)")
    probs = [k / 9 for k in range(1, 10)]
    for steps in (1 << 16, 7):
        got = discrete_quantiles(df, {c: probs for c in "rwm"}, steps=steps)
        for k, c in enumerate("rwm"):
            assert got[c] == [brute([row[k] for row in rows], p) for p in probs]
