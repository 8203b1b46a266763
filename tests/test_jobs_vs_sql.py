"""Landing scans, staging, zones, raw loads and imputation agree with their
reference SQL on the delivered tables."""

import pytest

from stowage.plans import landing, raw_load, snapshot, star, trip_sql, zoned
from tests.helpers import assert_same_rows

CASES = [
    (landing.scan_monthly_trips_job, trip_sql.SCAN_MONTHLY_TRIPS_SQL),
    (landing.union_deliveries_job, trip_sql.UNION_DELIVERIES_SQL),
    (landing.skipped_months_job, trip_sql.SKIPPED_MONTHS_SQL),
    (landing.preview_rows_job, trip_sql.PREVIEW_ROWS_SQL),
    (zoned.stage_trips_job, trip_sql.STAGE_TRIPS_SQL),
    (zoned.stage_zones_job, trip_sql.STAGE_ZONES_SQL),
    (zoned.load_zones_job, trip_sql.LOAD_ZONES_SQL),
    (zoned.build_zoned_trips_job, trip_sql.BUILD_ZONED_TRIPS_SQL),
    (zoned.check_zoned_not_null_job, trip_sql.CHECK_ZONED_NOT_NULL_SQL),
    (zoned.check_pickup_zone_relationship_job, trip_sql.CHECK_PICKUP_ZONE_RELATIONSHIP_SQL),
    (zoned.check_passenger_accepted_values_job, trip_sql.CHECK_PASSENGER_ACCEPTED_VALUES_SQL),
    (zoned.borough_flow_matrix_job, trip_sql.BOROUGH_FLOW_MATRIX_SQL),
    (raw_load.ingest_raw_trips_job, trip_sql.INGEST_RAW_TRIPS_SQL),
    (raw_load.reload_revised_months_job, trip_sql.RELOAD_REVISED_MONTHS_SQL),
    (raw_load.resume_month_plan_job, trip_sql.RESUME_MONTH_PLAN_SQL),
    (star.backfill_trips_job, trip_sql.BACKFILL_TRIPS_SQL),
    (star.check_source_ready_job, trip_sql.CHECK_SOURCE_READY_SQL),
    (star.quarantine_rejected_trips_job, trip_sql.QUARANTINE_REJECTED_TRIPS_SQL),
    (snapshot.snapshot_load_trips_job, trip_sql.SNAPSHOT_LOAD_TRIPS_SQL),
    (snapshot.upper_median_job, trip_sql.UPPER_MEDIAN_SQL),
    (landing.null_counts_job, trip_sql.NULL_COUNTS_SQL),
    (landing.profile_table_job, trip_sql.PROFILE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


ODD = [c for c in CASES if c[0].__name__ in {
    "union_deliveries_job", "stage_trips_job", "load_zones_job", "build_zoned_trips_job",
    "check_pickup_zone_relationship_job", "borough_flow_matrix_job", "ingest_raw_trips_job",
    "preview_rows_job", "upper_median_job", "quarantine_rejected_trips_job", "null_counts_job",
    "profile_table_job",
}]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
