"""Star schema: dimensions before facts, unique stable keys, incremental months."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stowage.plans import raw_load, reports, star, trips
from stowage.plans.warehouse import Warehouse
from stowage.settings import shared_dir
from tests.builders import delivered, month_file, trip


def _loaded(spark, scratch_dir, rows):
    wh = Warehouse(tempfile.mkdtemp(prefix="star-", dir=scratch_dir))
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, rows)))
    return wh


def _rows():
    rows = []
    for m in (1, 2, 3):
        f = month_file(2015, m)
        rows += [trip(delivery_file=f, VendorID=v, payment_type=p, PULocationID=100 + m, fare_amount=float(10 + m))
                 for v, p in [(1, 1), (2, 2), (4, 0), (None, None)]]
        rows += [trip(delivery_file=f)] * 3  # exact copies
        rows.append(trip(delivery_file=f, trip_distance=0.0))  # rejected
    return rows


def test_build_star_invariants(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    built = star.build_star(spark, wh)
    fact = spark.read.parquet(wh.fact)
    raw = spark.read.parquet(wh.raw_trips)
    assert fact.count() == trips.valid_trips(raw).count() == 21
    keys = [r[0] for r in fact.select("trip_key").collect()]
    assert len(set(keys)) == len(keys) and None not in keys
    assert fact.where(F.col("vendor_key").isNull()).count() == 3
    q = built.quality.first()
    assert (q["null_vendors"], q["over_180_mins"], q["over_100_miles"], q["over_500_amount"], q["over_6_passengers"]) == (3, 0, 0, 0, 0)
    vendors = {r["vendor_id"]: r["vendor_name"] for r in star.read_dimension(spark, wh, star.DIMENSIONS[0]).collect()}
    assert vendors == {1: "Creative Mobile Technologies", 2: "VeriFone Inc", 4: "Unknown"}
    revenue = {r[0]: r[1] for r in reports.revenue_by_vendor(trips.fact_trips(trips.valid_trips(raw))).collect()}
    assert set(revenue) == {"Creative Mobile Technologies", "VeriFone Inc", "Unknown"}
    # A second build adds nothing.
    again = star.build_star(spark, wh)
    assert again.added_months == [] and set(again.added_members.values()) == {0}
    assert spark.read.parquet(wh.fact).count() == 21


def test_missing_months_only_and_keys_kept(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.update_dimensions(spark, wh, spark.read.parquet(wh.raw_trips))
    star.append_fact_months(spark, wh, [(2015, 1)])
    first = {tuple(r) for r in spark.read.parquet(wh.fact).select("trip_key", "fare_amount").collect()}
    assert [tuple(r) for r in star.missing_fact_months(spark, wh).collect()] == [(2015, 2), (2015, 3)]
    added = star.append_missing_fact_months(spark, wh)
    assert added == [(2015, 2), (2015, 3)]
    fact = spark.read.parquet(wh.fact)
    jan = {tuple(r) for r in fact.where("source_month = 1").select("trip_key", "fare_amount").collect()}
    assert jan == first
    assert fact.where("source_month > 1").agg(F.min("trip_key")).first()[0] > max(k for k, _ in first)
    assert star.append_missing_fact_months(spark, wh) == []


def test_refresh_replaces_months_and_keeps_others(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    before = {tuple(r) for r in spark.read.parquet(wh.fact).where("source_month != 2").select("trip_key").collect()}
    resent = [trip(delivery_file=month_file(2015, 2), VendorID=5, PULocationID=777)] * 9
    raw_load.reload_revised(spark, wh, delivered(spark, resent))
    star.refresh_fact_months(spark, wh, [(2015, 2)])
    fact = spark.read.parquet(wh.fact)
    assert {tuple(r) for r in fact.where("source_month != 2").select("trip_key").collect()} == before
    feb = fact.where("source_month = 2")
    assert feb.count() == 9 and feb.where(F.col("vendor_key").isNull()).count() == 0
    assert feb.agg(F.min("trip_key")).first()[0] > max(k for (k,) in before)
    pickup = {r["location_id"]: r["pickup_key"] for r in star.read_dimension(spark, wh, star.DIMENSIONS[2]).collect()}
    assert 777 in pickup


def test_cluster_keeps_rows_and_orders_files(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    before = sorted(tuple(r) for r in spark.read.parquet(wh.fact).collect())
    star.cluster_fact(spark, wh)
    after = sorted(tuple(r) for r in spark.read.parquet(wh.fact).collect())
    assert before == after
    for root, _, names in os.walk(wh.fact):
        for n in names:
            if n.endswith(".parquet"):
                times = [r[0] for r in spark.read.parquet(os.path.join(root, n)).select("tpep_pickup_datetime").collect()]
                assert times == sorted(times)


def test_cluster_keeps_its_copy_only_after_a_failure(spark, scratch_dir, monkeypatch):
    def copies():
        folder = shared_dir(spark).removeprefix("file:") + "/stowage"
        return {n for n in os.listdir(folder) if n.startswith("fact-copy-")}

    def fail(*_):
        raise OSError("no space left")

    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    rows = spark.read.parquet(wh.fact).count()
    before = copies() if os.path.isdir(shared_dir(spark).removeprefix("file:") + "/stowage") else set()
    star.cluster_fact(spark, wh)
    monkeypatch.setattr(star, "write_clustered", fail)
    with pytest.raises(RuntimeError, match="kept in"):
        star.cluster_fact(spark, wh)
    (kept,) = copies() - before
    assert spark.read.parquet(f"{shared_dir(spark)}/stowage/{kept}").count() == rows


def test_star_refused_without_raw_rows(spark, scratch_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="star-", dir=scratch_dir))
    with pytest.raises(star.StarBuildRefused):
        star.build_star(spark, wh)
    assert not os.path.exists(wh.fact)


def test_star_refused_for_years_out_of_range(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, [trip(delivery_file=month_file(2009, 1))])
    with pytest.raises(star.StarBuildRefused):
        star.build_star(spark, wh)
    assert not os.path.exists(wh.dimension("dim_vendor"))


def test_quarantine_plus_fact_equals_raw(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    star.quarantine_rejected(spark, wh)
    star.quarantine_rejected(spark, wh)
    q = spark.read.parquet(wh.rejected)
    assert q.count() + spark.read.parquet(wh.fact).count() == spark.read.parquet(wh.raw_trips).count()
    assert {tuple(r[0]) for r in q.select("reasons").collect()} == {("distance",)}


def test_reconciliation_balances_and_views_answer_sql(spark, scratch_dir):
    from stowage.plans.warehouse import register_views

    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    rows = star.reconcile_fact_months(spark, wh).collect()
    assert len(rows) == 3 and all(r["balanced"] for r in rows)
    assert sum(r["fact_rows"] for r in rows) == 21
    assert {"fact_trips", "dim_vendor", "yellow_taxi_trips"} <= set(register_views(spark, wh))
    by_sql = spark.sql(
        "SELECT v.vendor_name, SUM(CAST(f.total_amount AS DECIMAL(18,2))) AS total "
        "FROM fact_trips f JOIN dim_vendor v ON f.vendor_key = v.vendor_key GROUP BY v.vendor_name"
    ).collect()
    by_df = reports.revenue_by_vendor(trips.fact_trips(trips.valid_trips(spark.read.parquet(wh.raw_trips)))).collect()
    assert sorted((r[0], r[1]) for r in by_sql) == sorted((r[0], r[1]) for r in by_df)
    # A copy whose fact lost a month is no longer balanced there.
    broken = Warehouse(tempfile.mkdtemp(prefix="broken-", dir=scratch_dir))
    spark.read.parquet(wh.raw_trips).write.partitionBy(*trips.PARTITION_COLUMNS).parquet(broken.raw_trips)
    spark.read.parquet(wh.fact).where("source_month != 2").write.partitionBy(*trips.PARTITION_COLUMNS).parquet(broken.fact)
    flags = {r["source_month"]: r["balanced"] for r in star.reconcile_fact_months(spark, broken).collect()}
    assert flags == {1: True, 2: False, 3: True}


def test_reports_on_stored_star_equal_reports_on_raw(spark, scratch_dir):
    from tests.helpers import normalized

    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    stored = star.star_facts(spark, wh)
    direct = trips.fact_trips(trips.valid_trips(spark.read.parquet(wh.raw_trips)))
    for report in (reports.revenue_by_vendor, reports.revenue_by_payment_type, reports.monthly_trip_summary,
                   reports.top_routes_per_month, reports.fact_quality_report):
        assert normalized(report(stored).collect()) == normalized(report(direct).collect())
    assert star.star_facts(spark, wh, [(2015, 2)]).count() == 7


def test_cluster_selected_months_only(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    jan = sorted(os.listdir(os.path.join(wh.fact, "source_year=2015", "source_month=1")))
    star.cluster_fact(spark, wh, [(2015, 2)])
    assert sorted(os.listdir(os.path.join(wh.fact, "source_year=2015", "source_month=1"))) == jan
    assert spark.read.parquet(wh.fact).count() == 21


def test_star_does_not_depend_on_shuffle_partitions(spark, scratch_dir):
    import shutil

    wh = _loaded(spark, scratch_dir, _rows())
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            copy = Warehouse(tempfile.mkdtemp(prefix="parts-", dir=scratch_dir))
            shutil.copytree(wh.raw_trips, copy.raw_trips)
            star.build_star(spark, copy)
            # trip_key leads each row and is unique, so rows sort without comparing NULLs.
            fact = sorted(tuple(r) for r in spark.read.parquet(copy.fact).select(*trips.FACT_COLUMNS).collect())
            dims = [sorted(map(tuple, star.read_dimension(spark, copy, d).collect())) for d in star.DIMENSIONS]
            results.append((fact, dims))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_refresh_empties_a_month_without_valid_trips(spark, scratch_dir):
    wh = _loaded(spark, scratch_dir, _rows())
    star.build_star(spark, wh)
    star.quarantine_rejected(spark, wh)
    before = {tuple(r) for r in spark.read.parquet(wh.fact).where("source_month != 3").select("trip_key").collect()}
    raw_load.reload_revised(spark, wh, delivered(spark, [trip(delivery_file=month_file(2015, 3), fare_amount=0.0)] * 9))
    assert star.refresh_fact_months(spark, wh, [(2015, 3)]) == [(2015, 3)]
    fact = spark.read.parquet(wh.fact)
    assert fact.where("source_month = 3").count() == 0
    assert {tuple(r) for r in fact.where("source_month != 3").select("trip_key").collect()} == before
    # The quarantine of a month whose rows now all pass is emptied the same way.
    raw_load.reload_revised(spark, wh, delivered(spark, [trip(delivery_file=month_file(2015, 2))] * 12))
    star.quarantine_rejected(spark, wh, [(2015, 2)])
    q = spark.read.parquet(wh.rejected)
    assert q.where("source_month = 2").count() == 0 and q.where("source_month = 1").count() == 1


def _delivered_dir(spark, scratch_dir, rows):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    delivered(spark, rows).write.parquet(os.path.join(folder, "taxi_trips.parquet"))
    delivered(spark, []).write.parquet(os.path.join(folder, "trip_resends.parquet"))
    return folder


def test_jobs_take_deliveries_of_every_year(spark, scratch_dir):
    rows = [trip(delivery_file=month_file(2017, 3))] * 2 + [trip(VendorID=4, delivery_file=month_file(2018, 1))] * 3
    folder = _delivered_dir(spark, scratch_dir, rows)
    assert star.build_star_schema_job(spark, folder).count() == 5
    assert {r["vendor_id"] for r in star.dim_vendor_job(spark, folder).collect()} >= {4}
    assert star.check_source_ready_job(spark, folder).first()["row_count"] == 5
    assert star.quarantine_rejected_trips_job(spark, folder).count() == 0


def test_jobs_without_valid_trips(spark, scratch_dir):
    folder = _delivered_dir(spark, scratch_dir, [trip(trip_distance=-1.0, delivery_file=month_file(2018, 1))] * 3)
    assert star.build_star_schema_job(spark, folder).count() == 0
    assert star.quarantine_rejected_trips_job(spark, folder).count() == 3


def test_a_month_without_valid_trips_is_not_reported_as_added(spark, scratch_dir):
    rows = [trip(delivery_file=month_file(2017, 3)), trip(trip_distance=-1.0, delivery_file=month_file(2017, 4))]
    wh = _loaded(spark, scratch_dir, rows)
    assert star.build_star(spark, wh).added_months == [(2017, 3)]


def test_dimension_without_codes_has_no_members(spark):
    raw = trips.conform_raw(delivered(spark, [trip(payment_type=None)]))
    counts = {r["dimension"]: r["members"] for r in reports.dimension_row_counts(raw).collect()}
    assert counts["dim_payment_type"] == 0 and len(counts) == 4
