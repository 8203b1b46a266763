"""Named tables, the stored duration model and the monthly summaries."""

import math
import tempfile

import pytest

from stowage.plans import trip_sql, trips
from stowage.plans.durations import fit_durations, known_trips, predict_durations, predict_trip_duration_job
from stowage.plans.publish import build_layers, publish, publish_warehouse_job, published_counts, register_table
from stowage.plans.rolling_year import read_summaries, rolling_year, rolling_year_profile_job, store_summaries
from stowage.plans.warehouse import Warehouse
from tests.builders import delivered, month_file, trip
from tests.helpers import assert_same_rows, duckdb_rows


def test_published_tables_match_sql(spark, small_dir):
    assert_same_rows(publish_warehouse_job(spark, small_dir), small_dir, trip_sql.PUBLISHED_COUNTS_SQL)


def test_publishing_again_adds_nothing(spark, scratch_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="named-", dir=scratch_dir))
    first = delivered(spark, [trip(), trip(PULocationID=None), trip(fare_amount=-1.0)])
    zones = spark.createDataFrame([(100, "B", "Z", "S"), (200, "B", "Y", "S")], "LocationID long, Borough string, Zone string, service_zone string")
    counts = []
    for _ in range(2):
        build_layers(spark, wh, first, None, zones)
        publish(spark, wh)
        counts.append(sorted(map(tuple, published_counts(spark, wh).collect())))
    assert counts[0] == counts[1]
    assert spark.table("clean.fact_trips").where("source_year = 2015 AND source_month = 1").count() == 2
    # A table that owns its files is never dropped.
    spark.sql("CREATE SCHEMA IF NOT EXISTS own_files")
    spark.range(3).write.mode("overwrite").saveAsTable("own_files.kept")
    with pytest.raises(ValueError):
        register_table(spark, "own_files", "kept", wh.raw_zones)
    assert spark.table("own_files.kept").count() == 3


def test_predictions_beat_the_mean(spark, mid_dir):
    rows = [(r["duration_minutes"], r["predicted_minutes"]) for r in predict_trip_duration_job(spark, mid_dir).collect()]
    _, found = duckdb_rows(mid_dir, trip_sql.TRIP_CTES + "SELECT AVG(minutes) FILTER (source_year <= 2016), COUNT(*) FILTER (source_year > 2016) FROM valid")
    mean, n = found[0]
    assert len(rows) == n and all(p is not None and 1 <= p <= 180 for _, p in rows)
    error = math.sqrt(sum((t - p) ** 2 for t, p in rows))
    assert error <= 0.6 * math.sqrt(sum((t - mean) ** 2 for t, _ in rows))


def test_unseen_and_missing_codes_are_predicted(spark, scratch_dir):
    path = tempfile.mkdtemp(prefix="model-", dir=scratch_dir) + "/model"
    known = [trip(trip_distance=float(d), PULocationID=d) for d in range(1, 40)]
    fit_durations(known_trips(trips.conform_raw(delivered(spark, known))), path)
    new = [trip(PULocationID=9999, VendorID=7), trip(PULocationID=None, VendorID=None, RatecodeID=None), trip(), trip()]
    got = [r["predicted_minutes"] for r in predict_durations(spark, path, known_trips(trips.conform_raw(delivered(spark, new)))).collect()]
    assert len(got) == 4 and all(1 <= p <= 180 for p in got) and got[2] == got[3]
    with pytest.raises(ValueError):
        fit_durations(known_trips(trips.conform_raw(delivered(spark, []))), path + "-none")


def _check_rolling(spark, folder, rows):
    _, valid = duckdb_rows(folder, trip_sql.TRIP_CTES + "SELECT source_year * 12 + source_month - 1, minutes, pulocationid, dolocationid FROM valid")
    months = {v[0] for v in valid}
    assert {r["source_year"] * 12 + r["source_month"] - 1 for r in rows} == months and len(rows) == len(months)
    for r in rows:
        last = r["source_year"] * 12 + r["source_month"] - 1
        own = [v for v in valid if last - 12 < v[0] <= last]
        routes = len({v[2:] for v in own if None not in v[2:]})
        assert r["trips"] == len(own) and abs(r["routes_est"] - routes) <= 0.05 * routes
        times = sorted(v[1] for v in own)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            places = [i + 1 for i, t in enumerate(times) if math.isclose(t, r[name], abs_tol=1e-9)]
            assert min(abs(p - math.ceil(q * len(own))) for p in places) <= 0.01 * len(own)


def test_rolling_year_within_stated_errors(spark, small_dir, mid_dir):
    for folder in (small_dir, mid_dir):
        _check_rolling(spark, folder, rolling_year_profile_job(spark, folder).collect())


def test_redelivered_month_renews_only_itself(spark, scratch_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="summaries-", dir=scratch_dir))

    def facts(*rows):
        return trips.fact_trips(trips.valid_trips(trips.conform_raw(delivered(spark, list(rows)))))

    assert rolling_year(read_summaries(spark, wh)).count() == 0
    store_summaries(facts(*[trip(delivery_file=month_file(2015, m)) for m in (1, 2, 3)]), wh)
    others = {f for f in read_summaries(spark, wh).inputFiles() if "source_month=2" not in f}
    store_summaries(facts(*[trip(delivery_file=month_file(2015, 2))] * 5), wh, [(2015, 2)])
    assert others <= set(read_summaries(spark, wh).inputFiles())
    assert sorted((r["source_month"], r["trips"]) for r in rolling_year(read_summaries(spark, wh)).collect()) == [(1, 1), (2, 6), (3, 7)]
    store_summaries(facts(trip(delivery_file=month_file(2015, 2), fare_amount=-1.0)), wh, [(2015, 2)])
    assert sorted((r["source_month"], r["trips"]) for r in rolling_year(read_summaries(spark, wh)).collect()) == [(1, 1), (3, 2)]
