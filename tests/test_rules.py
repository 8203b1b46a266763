"""Cleaning rules of the fact load, at and around each limit."""

import datetime as dt

from pyspark.sql import functions as F

from stowage.operators.rules import failed_rule_names, failure_counts
from stowage.plans import trips
from tests.builders import PICKUP, delivered, trip


def _kept(spark, rows, column):
    raw = trips.conform_raw(delivered(spark, rows))
    return sorted(r[0] for r in trips.valid_trips(raw).select(column).collect())


def test_distance_limits(spark):
    values = [0.0, 0.01, 100.0, 100.01, None, float("nan")]
    kept = _kept(spark, [trip(trip_distance=v) for v in values], "trip_distance")
    assert [round(k, 2) for k in kept] == [0.01, 100.0]


def test_fare_and_total_limits(spark):
    values = [-1.0, 0.0, 0.01, 500.0, 500.01]
    assert [round(k, 2) for k in _kept(spark, [trip(fare_amount=v) for v in values], "fare_amount")] == [0.01, 500.0]
    assert [round(k, 2) for k in _kept(spark, [trip(total_amount=v) for v in values], "total_amount")] == [0.01, 500.0]


def test_passenger_limits_before_int_cast(spark):
    values = [0.0, 1.0, 6.0, 6.4, 7.0, None]
    assert _kept(spark, [trip(passenger_count=v) for v in values], "passenger_count") == [1.0, 6.0]


def test_duration_limits(spark):
    seconds = [-60, 0, 59, 60, 10800, 10801]
    rows = [trip(tpep_dropoff_datetime=PICKUP + dt.timedelta(seconds=s)) for s in seconds]
    raw = trips.conform_raw(delivered(spark, rows))
    kept = sorted(r[0] for r in trips.valid_trips(raw).select(trips.duration_minutes()).collect())
    assert kept == [1.0, 180.0]


def test_untested_fields_and_duplicates_are_kept(spark):
    rows = [trip(tip_amount=-5.0), trip(tpep_pickup_datetime=dt.datetime(2014, 12, 31, 23, 0), tpep_dropoff_datetime=dt.datetime(2014, 12, 31, 23, 30)), trip(), trip()]
    raw = trips.conform_raw(delivered(spark, rows))
    assert trips.valid_trips(raw).count() == 4


def test_failed_rule_names_in_order(spark):
    rows = [trip(trip_distance=0.0, passenger_count=None), trip(tpep_dropoff_datetime=None), trip()]
    raw = trips.conform_raw(delivered(spark, rows))
    reasons = sorted(tuple(r[0]) for r in raw.select(failed_rule_names(trips.TRIP_RULES)).collect())
    assert reasons == [(), ("distance", "passengers"), ("timestamps", "duration")]


def test_failure_counts_add_up(spark):
    rows = [trip(trip_distance=0.0), trip(fare_amount=0.0, total_amount=0.0), trip()]
    raw = trips.conform_raw(delivered(spark, rows))
    r = failure_counts(raw, trips.TRIP_RULES, trips.PARTITION_COLUMNS).first()
    assert (r["raw_rows"], r["bad_distance"], r["bad_fare"], r["bad_total"], r["rejected"]) == (3, 1, 1, 1, 2)
    assert r["raw_rows"] - r["rejected"] == trips.valid_trips(raw).count()


def test_empty_input_counts_zero(spark):
    raw = trips.conform_raw(delivered(spark, [trip()])).where(F.lit(False))
    assert failure_counts(raw, trips.TRIP_RULES, []).first()["rejected"] == 0


def test_month_inventory_and_total(spark):
    from stowage.plans import reports

    rows = [trip(delivery_file=f"trips_2015-{m:02d}.parquet") for m in (3, 1, 1)]
    inventory = reports.raw_month_inventory(trips.conform_raw(delivered(spark, rows)))
    assert [tuple(r) for r in inventory.collect()] == [(2015, 1, 2), (2015, 3, 1)]
    assert reports.inventory_total(inventory).first()[0] == 3
    assert reports.inventory_total(inventory.where(F.lit(False))).first()[0] == 0
