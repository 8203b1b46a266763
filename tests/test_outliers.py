"""Zone-pair duration outliers against a brute-force ranking."""

import datetime as dt
import math
import random

from stowage.plans import reports, trips
from tests.builders import PICKUP, delivered, trip


def test_outliers_match_brute_force(spark):
    rng = random.Random(7)
    rows, durations = [], {}
    # A hot pair with a third of the trips, a normal pair, and a pair with too few trips to rate.
    for pair, n in (((148, 200), 600), ((10, 20), 300), ((30, 40), 50)):
        for _ in range(n):
            minutes = rng.randint(1, 179)
            rows.append(trip(PULocationID=pair[0], DOLocationID=pair[1], tpep_dropoff_datetime=PICKUP + dt.timedelta(minutes=minutes)))
            durations.setdefault(pair, []).append(float(minutes))
    rows += [trip(PULocationID=None)] * 5
    facts = trips.fact_trips(trips.valid_trips(trips.conform_raw(delivered(spark, rows))))
    out = reports.zone_pair_duration_outliers(facts).collect()
    by_pair = {}
    for r in out:
        by_pair.setdefault((r["pickup_location"], r["dropoff_location"]), []).append(r)
    assert (30, 40) not in by_pair
    for pair in ((148, 200), (10, 20)):
        values = sorted(durations[pair])
        n = len(values)
        threshold = by_pair[pair][0]["pair_threshold_minutes"]
        ranks = [i + 1 for i, v in enumerate(values) if v == threshold]
        assert ranks and min(abs(r - math.ceil(0.99 * n)) for r in ranks) <= n / 10_000 + 1
        assert sorted(r["trip_duration_minutes"] for r in by_pair[pair]) == [v for v in values if v > threshold]
        assert all(r["pair_trips"] == n for r in by_pair[pair])
