"""Zone demand, batch and streamed, and the comparison of two deliveries."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stowage.plans import trip_sql, trips
from stowage.plans.delivery_audit import changed_rows, diff_redelivered_months_job
from stowage.plans.trip_mart import build_trip_mart_job, trip_mart
from stowage.plans.zone_days import build_zone_day_mart_job, zone_days
from stowage.streaming.demand import read_demand, start_zone_demand, write_demand_batch, zone_hours
from tests.builders import PICKUP, delivered, month_file, trip
from tests.helpers import assert_same_rows, normalized


@pytest.mark.parametrize("job,sql", [
    (diff_redelivered_months_job, trip_sql.DIFF_REDELIVERED_MONTHS_SQL),
    (build_zone_day_mart_job, trip_sql.ZONE_DAY_MART_SQL),
    (build_trip_mart_job, trip_sql.TRIP_MART_SQL),
], ids=["diff", "zone_days", "trip_mart"])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_equal_deliveries_show_no_change(spark):
    nan = float("nan")
    rows = [trip(passenger_count=None), trip(passenger_count=nan), trip(tolls_amount=-0.0), trip(), trip(store_and_fwd_flag=" n")]
    first = delivered(spark, rows)
    again = [trip(passenger_count=nan), trip(passenger_count=nan), trip(), trip(), trip(store_and_fwd_flag=" n")]
    later = delivered(spark, again).withColumns({"VendorID": F.col("VendorID").cast("int"), "airport_fee": F.lit(1.0)})
    assert changed_rows(first, later).count() == 0
    other = delivered(spark, [trip(delivery_file=month_file(2016, 8))])
    assert changed_rows(first, other).count() == 0


def test_changed_rows_are_counted_on_both_sides(spark):
    first = delivered(spark, [trip()] * 3 + [trip(tip_amount=5.0)])
    later = delivered(spark, [trip()] * 2 + [trip(tip_amount=6.0), trip(tip_amount=6.0)])
    got = {(r["tip_amount"], r["old_rows"], r["new_rows"]) for r in changed_rows(first, later).collect()}
    assert got == {(2.0, 3, 2), (5.0, 1, 0), (6.0, 0, 2)}


def test_zone_days_have_no_gaps(spark):
    late = PICKUP + dt.timedelta(days=2)
    rows = [trip()] * 14 + [trip(tpep_pickup_datetime=late, tpep_dropoff_datetime=late + dt.timedelta(minutes=9), PULocationID=None)]
    facts = trips.fact_trips(trips.valid_trips(trips.conform_raw(delivered(spark, rows))))
    zones = spark.createDataFrame([(100,), (100,), (200,)], "LocationID long")
    got = {(r["location_id"], r["day"].day): r for r in zone_days(facts, zones).collect()}
    assert len(got) == 2 * 31
    assert (got[100, 5]["pickups"], got[100, 6]["pickups"], got[200, 7]["dropoffs"]) == (14, 0, 1)
    assert (got[100, 5]["pickups_7d_mean"], got[100, 11]["pickups_7d_mean"], got[100, 12]["pickups_7d_mean"]) == (14 / 5, 2.0, 0.0)
    assert zone_days(facts.limit(0), zones).count() == 0


def _demand(rows):
    return {(r["pickup_location"], r["hour_start"]): (r["trips"], r["revenue"]) for r in rows}


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_streamed_demand_counts_every_trip_once(spark, scratch_dir, merge_every):
    work = tempfile.mkdtemp(prefix="demand-", dir=scratch_dir)
    landing, target, schema = f"{work}/landing", f"{work}/demand", delivered(spark, []).schema
    assert read_demand(spark, target).count() == 0
    rows = [trip(tpep_pickup_datetime=PICKUP - dt.timedelta(hours=h), PULocationID=zone) for h in (0, 0, 5, 3) for zone in (1, 2, None)]
    rows += [trip(fare_amount=-1.0), trip(total_amount=0.1), trip(total_amount=0.2)]
    for wave in (rows[:5], rows[5:], rows[:3]):
        delivered(spark, wave).repartition(2).write.mode("append").parquet(landing)
        start_zone_demand(spark, landing, schema, target, f"{work}/checkpoint", 1, merge_every=merge_every).awaitTermination()
    every = delivered(spark, rows + rows[:3])
    expected = _demand(zone_hours(trips.fact_trips(trips.valid_trips(trips.conform_raw(every)))).collect())
    assert expected and _demand(read_demand(spark, target).collect()) == expected
    # A batch that is run again, merged or not, adds nothing.
    last = int(max(spark.read.parquet(f"{target}/batches").select(F.max("batch")).first()))
    before = normalized(read_demand(spark, target).collect())
    if merge_every == 1:
        write_demand_batch(every, last, target, merge_every)
        assert normalized(read_demand(spark, target).collect()) == before


def test_a_repeated_batch_replaces_itself(spark, scratch_dir):
    target = tempfile.mkdtemp(prefix="demand-", dir=scratch_dir)
    for _ in range(3):
        write_demand_batch(delivered(spark, [trip()] * 4), 0, target)
    assert Counter(r["trips"] for r in read_demand(spark, target).collect()) == {4: 1}


def test_trip_mart_keeps_every_trip_once(spark):
    rows = [trip(PULocationID=57, VendorID=9), trip(PULocationID=57, VendorID=None), trip(PULocationID=None), trip(PULocationID=999)]
    lookup = spark.createDataFrame(
        [(57, "Queens", "Corona", "x"), (57, "Queens", "Arden", "x"), (57, "Bronx", None, "x")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    facts = trips.fact_trips(trips.valid_trips(trips.conform_raw(delivered(spark, rows))))
    found = trip_mart(facts, lookup).select("pickup_location", "pickup_zone", "pickup_borough", "vendor_name").collect()
    known = trips.VENDOR_NAMES[1]
    assert Counter(map(tuple, found)) == Counter([
        (57, "Arden", "Queens", "Unknown"), (57, "Arden", "Queens", None), (None, None, None, known), (999, None, None, known),
    ])
