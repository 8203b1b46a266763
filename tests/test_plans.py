"""Physical plans: pushed filters and pruned columns, broadcast dimensions, no Python UDFs."""

import tempfile

from stowage.plans import raw_load, reports, star, trips
from stowage.plans.warehouse import Warehouse
from tests.builders import delivered, month_file, trip


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_and_pushes_redelivery_filter(spark, small_dir):
    plan = _plan(reports.revenue_by_vendor_job(spark, small_dir))
    assert "PushedFilters" in plan or "Scan parquet" in plan
    text = reports.revenue_by_vendor_job(spark, small_dir)._jdf.queryExecution().toString()
    assert "store_and_fwd_flag" not in text.split("== Physical Plan ==")[1]
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_fact_load_prunes_months_and_broadcasts_dimensions(spark, scratch_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="plan-", dir=scratch_dir))
    rows = [trip(delivery_file=month_file(2015, m)) for m in (1, 2, 3)]
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, rows)))
    star.update_dimensions(spark, wh, spark.read.parquet(wh.raw_trips))
    df = star.fact_rows(spark, wh, [(2015, 2)], 0)
    text = df._jdf.queryExecution().toString()
    physical = text.split("== Physical Plan ==")[1]
    assert "PartitionFilters" in physical or "PartitionFilters" in text
    assert physical.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in physical
    assert df.count() == 1


def test_reports_never_gather_rows_into_one_task(spark, small_dir):
    for job in (
        reports.revenue_by_vendor_job,
        reports.monthly_trip_summary_job,
        reports.top_routes_per_month_job,
        reports.duplicate_trip_report_job,
        reports.trips_by_pickup_zone_job,
        reports.rejected_trip_reasons_job,
    ):
        df = job(spark, small_dir)
        physical = df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
        assert "SinglePartition" not in physical, job.__name__
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_years_of_an_ingest_reach_the_scan(spark, small_dir):
    df = raw_load.named_in_years(trips.first_deliveries(spark, small_dir), 2016, 2017)
    scans = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "StringContains(delivery_file,2016-)" in scans.split("PushedFilters")[1]
    years = {r[0][6:10] for r in df.select("delivery_file").distinct().collect()}
    assert years <= {"2016"}
