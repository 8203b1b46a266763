"""Sketch accuracy on a hot key, and properties of the exact statistics."""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stowage.operators import sketches
from stowage.operators.stats import upper_median


def test_heavy_hitters_exact_on_hot_key(spark):
    # One zone holds a third of the rows of a group.
    rows = [("g", 148)] * 400 + [("g", z) for z in range(800)] + [("h", 1)] * 10 + [("h", None)] * 5
    df = spark.createDataFrame(rows, "grp string, zone int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in sketches.heavy_hitters(df, ["grp"], "zone", 0.05).collect()}
    assert got == {("g", 148): (401.0, 401 / 1200), ("h", 1): (10.0, 1.0)}


def test_approx_distinct_and_quantiles(spark):
    rng = random.Random(3)
    values = [rng.random() * 100 for _ in range(5000)]
    rows = [("a", i % 700, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, zone int, x double")
    est = sketches.approx_distinct(df, ["g"], "zone", "n").first()["n"]
    assert abs(est - 700) <= 0.05 * 700
    q = sketches.approx_quantiles(df, ["g"], "x", [0.5, 0.9], ["p50", "p90"]).first()
    ordered = sorted(values)
    for prob, col in ((0.5, "p50"), (0.9, "p90")):
        rank = ordered.index(q[col]) + 1
        assert abs(rank - math.ceil(prob * len(values))) <= len(values) / 10_000 + 1
    assert q["n"] == 5000


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5), st.floats(-1e3, 1e3)), min_size=1, max_size=120),
    st.sampled_from([5, 1000]),
)
def test_upper_median_equals_sorting(spark, values, range_rows):
    kept = sorted(float(v) for v in values if v is not None and v == v)
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    if not kept:
        try:
            upper_median(df, ["x"])
        except ValueError:
            return
        raise AssertionError("expected an error for an all-missing column")
    r = upper_median(df, ["x"], exact_range_rows=range_rows, buckets=4).first()
    assert (r["upper_median"], r["non_missing"]) == (kept[len(kept) // 2], len(kept))
