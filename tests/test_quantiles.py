"""Exact distributed quantiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from orderlens.functions.quantiles import order_statistics


def brute(values, p):
    v = sorted(values)
    n = len(v)
    h = (n - 1) * p
    f = math.floor(h)
    if f >= n - 1 or h == f:
        return v[min(f, n - 1)]
    return v[f] + (h - f) * (v[f + 1] - v[f])


CASES = {
    "tiny": [3.0],
    "two": [1.0, 2.0],
    "ties": [1.0] * 500 + [2.0] * 300 + [5.0] * 7,
    "money": [round(random.Random(1).uniform(0, 500), 2) for _ in range(5000)],
    # One value holds a third of the rows, the rest a long tail.
    "hot_value": [9.99] * 4000 + [round(x * 0.37, 2) for x in range(8000)],
    "negative": [-x / 4 for x in range(1001)],
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_exact_quantiles_match_brute_force(spark, case):
    values = CASES[case]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = order_statistics(df.repartition(7), {"x": probs})["x"]
    assert got["count"] == len(values)
    assert got["min"] == min(values) and got["max"] == max(values)
    for p in probs:
        assert got["quantiles"][p] == pytest.approx(brute(values, p), abs=1e-9), p


def test_narrowing_path_is_exact(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 10**6) / 100 for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    # A tiny value budget forces the brackets to be narrowed over several passes.
    got = order_statistics(df, {"x": [0.2, 0.5, 0.8]}, accuracy=100, max_bracket_values=50)["x"]
    for p in [0.2, 0.5, 0.8]:
        assert got["quantiles"][p] == pytest.approx(brute(values, p), abs=1e-9)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    got = order_statistics(df, {"x": [0.5]})["x"]
    assert got["count"] == 0 and got["quantiles"][0.5] is None
