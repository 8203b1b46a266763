"""Exact upper median, missing-value counts and table profiles."""

import random

import pytest

from stowage.operators.stats import fill_with_upper_median, null_counts, profile, upper_median


def _brute(values):
    kept = sorted(v for v in values if v is not None and v == v)
    return kept[len(kept) // 2], len(kept)


def test_upper_median_small(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 3), (4.0, None), (None, None)], "a double, b bigint")
    got = {r["column_name"]: (r["upper_median"], r["non_missing"]) for r in upper_median(df, ["a", "b"]).collect()}
    assert got == {"a": (3.0, 4), "b": (2.0, 3)}


def test_upper_median_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (5.0,)], "a double")
    assert upper_median(df, ["a"]).first()["upper_median"] == 5.0


def test_upper_median_all_missing_is_an_error(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    with pytest.raises(ValueError):
        upper_median(df, ["a"])


@pytest.mark.parametrize("seed", [1, 2])
def test_upper_median_narrowing_matches_sorting(spark, seed):
    rng = random.Random(seed)
    hot = [7.0] * 900  # a third of the values are one value
    values = hot + [rng.uniform(-50, 50) for _ in range(1500)] + [float(rng.randint(0, 20)) for _ in range(300)]
    rng.shuffle(values)
    ints = [rng.randint(0, 5) for _ in values]
    df = spark.createDataFrame(list(zip(values, ints)), "a double, b bigint")
    got = {r["column_name"]: (r["upper_median"], r["non_missing"]) for r in upper_median(df, ["a", "b"], exact_range_rows=50, buckets=8).collect()}
    assert got["a"] == _brute(values)
    assert got["b"] == _brute([float(i) for i in ints])


def test_fill_keeps_types(spark):
    df = spark.createDataFrame([(1.0, 1), (None, None), (3.0, 5), (2.0, 2)], "a double, b bigint")
    out = fill_with_upper_median(df, ["a", "b"])
    assert dict(out.dtypes) == {"a": "double", "b": "bigint"}
    assert [tuple(r) for r in out.collect()] == [(1.0, 1), (2.0, 2), (3.0, 5), (2.0, 2)]


def test_null_counts_and_profile(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, None)], "a double, s string")
    assert [tuple(r) for r in null_counts(df).collect()] == [("a", 1, 2), ("s", 2, 1)]
    assert [tuple(r) for r in profile(df).collect()] == [("a", 1, "double", 3, 1), ("s", 2, "string", 3, 2)]
