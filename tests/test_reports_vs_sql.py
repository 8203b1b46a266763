"""Trip reports agree with their reference SQL on the delivered tables."""

import pytest

from stowage.plans import reports, trip_sql
from tests.helpers import assert_same_rows

CASES = [
    (reports.revenue_by_vendor_job, trip_sql.REVENUE_BY_VENDOR_SQL),
    (reports.revenue_by_payment_type_job, trip_sql.REVENUE_BY_PAYMENT_TYPE_SQL),
    (reports.vendor_monthly_revenue_job, trip_sql.VENDOR_MONTHLY_REVENUE_SQL),
    (reports.monthly_trip_summary_job, trip_sql.MONTHLY_TRIP_SUMMARY_SQL),
    (reports.trips_by_pickup_zone_job, trip_sql.TRIPS_BY_PICKUP_ZONE_SQL),
    (reports.top_routes_per_month_job, trip_sql.TOP_ROUTES_PER_MONTH_SQL),
    (reports.hourly_demand_profile_job, trip_sql.HOURLY_DEMAND_PROFILE_SQL),
    (reports.fact_quality_report_job, trip_sql.FACT_QUALITY_REPORT_SQL),
    (reports.raw_quality_report_job, trip_sql.RAW_QUALITY_REPORT_SQL),
    (reports.raw_month_inventory_job, trip_sql.RAW_MONTH_INVENTORY_SQL),
    (reports.rejected_trip_reasons_job, trip_sql.REJECTED_TRIP_REASONS_SQL),
    (reports.duplicate_trip_report_job, trip_sql.DUPLICATE_TRIP_REPORT_SQL),
    (reports.late_trip_report_job, trip_sql.LATE_TRIP_REPORT_SQL),
    (reports.check_source_year_range_job, trip_sql.CHECK_SOURCE_YEAR_RANGE_SQL),
    (reports.dimension_row_counts_job, trip_sql.DIMENSION_ROW_COUNTS_SQL),
    (reports.filter_valid_trips_job, trip_sql.FILTER_VALID_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_payment_mix_matches_sql(spark, small_dir):
    assert_same_rows(reports.payment_mix_by_month_job(spark, small_dir), small_dir, trip_sql.PAYMENT_MIX_BY_MONTH_SQL)
