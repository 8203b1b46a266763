"""Peaks of trips under way, against stepping through every moment."""

import datetime as dt
import random

from stowage.plans import trip_sql
from stowage.plans.concurrency import peak_concurrency, peak_concurrent_trips_job
from tests.helpers import assert_same_rows

DAY = dt.datetime(2015, 3, 1)


def _peaks(spark, spans, **options):
    df = spark.createDataFrame(spans, "a timestamp_ntz, b timestamp_ntz")
    return {r["day"]: (r["peak_trips"], r["peak_start"]) for r in peak_concurrency(df, "a", "b", **options).collect()}


def _brute(spans):
    spans = [(a, b) for a, b in spans if a and b and b > a]
    moments = {t for s in spans for t in s}
    day = min(moments).replace(hour=0, minute=0, second=0, microsecond=0)
    while day <= max(moments):
        moments.add(day)
        day += dt.timedelta(days=1)
    out = {}
    for t in sorted(moments):
        n = sum(a <= t < b for a, b in spans)
        if n and n > out.get(t.date(), (0,))[0]:
            out[t.date()] = (n, t)
    return out


def test_peaks_equal_every_moment(spark):
    draw = random.Random(4)

    def at(minutes):
        return DAY + dt.timedelta(minutes=minutes)

    spans = [(at(s := draw.randint(0, 4 * 1440)), at(s + draw.randint(-5, 200))) for _ in range(600)]
    spans += [(at(5 * 1440), at(9 * 1440 + 3)), (at(5 * 1440 - 9), at(6 * 1440)), (None, at(3)), (at(3), None)]
    assert _peaks(spark, spans) == _brute(spans)
    assert _peaks(spark, spans, slot_minutes=1440) == _brute(spans)


def test_end_is_not_under_way(spark):
    t = [DAY + dt.timedelta(minutes=m) for m in range(0, 60, 10)]
    spans = [(t[0], t[3]), (t[1], t[2]), (t[2], t[4])]
    assert _peaks(spark, spans) == {DAY.date(): (2, t[1])}
    assert _peaks(spark, spans[:0]) == {}


def test_job_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(peak_concurrent_trips_job(spark, folder), folder, trip_sql.PEAK_CONCURRENT_TRIPS_SQL)
