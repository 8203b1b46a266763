"""Reference SQL (DuckDB dialect) for the trip reports, over the delivered
tables ``taxi_trips``, ``trip_resends`` and ``taxi_zones`` as views.

The common table expressions restate, in plain SQL, what the DataFrame code
computes: the latest delivery of each monthly file, the raw-table shape, and
the valid trips of the fact load.  Tests run a query's SQL and its DataFrame
job on the same tables and compare the results.
"""

_RAW_NUMBERS = [
    ("passenger_count", True),
    ("trip_distance", True),
    ("RatecodeID", True),
    ("PULocationID", False),
    ("DOLocationID", False),
    ("payment_type", False),
    ("fare_amount", True),
    ("tip_amount", True),
    ("tolls_amount", True),
    ("total_amount", True),
]


def nan_test(expr: str) -> str:
    """SQL true when ``expr`` is NaN.

    Compared as text: DuckDB folds ``isnan`` on Parquet columns to false using
    the files' min/max statistics, which leave NaN out.
    """
    return f"lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan')"


def _raw_number(name: str, floating: bool) -> str:
    value = f"CAST({name} AS DOUBLE)"
    if floating:
        value = f"CASE WHEN {nan_test(name)} THEN NULL ELSE CAST({name} AS DOUBLE) END"
    return f"CAST({value} AS FLOAT) AS {name.lower()}"


_DELIVERED_COLUMNS = (
    "CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID, "
    "PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, delivery_file"
)

# Latest delivery of each monthly file, raw-table shape, valid trips.
TRIP_CTES = f"""
WITH delivered AS (
    SELECT {_DELIVERED_COLUMNS} FROM taxi_trips
    WHERE delivery_file NOT IN (SELECT delivery_file FROM trip_resends)
    UNION ALL
    SELECT {_DELIVERED_COLUMNS} FROM trip_resends
),
raw AS (
    SELECT CAST(VendorID AS SMALLINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           {", ".join(_raw_number(n, f) for n, f in _RAW_NUMBERS)},
           CAST(regexp_extract(delivery_file, '^trips_(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS INTEGER) AS source_year,
           CAST(regexp_extract(delivery_file, '^trips_(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS INTEGER) AS source_month
    FROM delivered
),
valid AS (
    SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS minutes
    FROM raw
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount > 0 AND fare_amount <= 500
      AND total_amount > 0 AND total_amount <= 500
      AND passenger_count BETWEEN 1 AND 6
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 BETWEEN 1 AND 180
)
"""

_VENDOR_NAME = (
    "CASE CAST(round_even(vendorid, 0) AS INTEGER) WHEN 1 THEN 'Creative Mobile Technologies' "
    "WHEN 2 THEN 'VeriFone Inc' ELSE 'Unknown' END"
)
_PAYMENT_DESCRIPTION = (
    "CASE CAST(round_even(payment_type, 0) AS INTEGER) WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' "
    "WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' ELSE 'Unknown' END"
)

REVENUE_BY_VENDOR_SQL = TRIP_CTES + f"""
SELECT {_VENDOR_NAME} AS vendor_name,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_ingresos
FROM valid WHERE vendorid IS NOT NULL
GROUP BY 1
"""

REVENUE_BY_PAYMENT_TYPE_SQL = TRIP_CTES + f"""
SELECT {_PAYMENT_DESCRIPTION} AS payment_description, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_ingresos
FROM valid WHERE payment_type IS NOT NULL
GROUP BY 1
"""

VENDOR_MONTHLY_REVENUE_SQL = TRIP_CTES + f"""
SELECT source_year, source_month, {_VENDOR_NAME} AS vendor_name, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_ingresos
FROM valid WHERE vendorid IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_TRIP_SUMMARY_SQL = TRIP_CTES + """
SELECT source_year, source_month, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       AVG(CAST(trip_distance AS DOUBLE)) AS avg_distance,
       AVG(minutes) AS avg_duration_minutes,
       AVG(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       SUM(CAST(tip_amount AS DOUBLE)) / SUM(CAST(fare_amount AS DOUBLE)) AS tip_share
FROM valid GROUP BY 1, 2
"""

TRIPS_BY_PICKUP_ZONE_SQL = TRIP_CTES + """
SELECT CAST(round_even(pulocationid, 0) AS INTEGER) AS pickup_location, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM valid WHERE pulocationid IS NOT NULL
GROUP BY 1
"""

TOP_ROUTES_PER_MONTH_SQL = TRIP_CTES + """
, routes AS (
    SELECT source_year, source_month,
           CAST(round_even(pulocationid, 0) AS INTEGER) AS pickup_location,
           CAST(round_even(dolocationid, 0) AS INTEGER) AS dropoff_location,
           COUNT(*) AS trips
    FROM valid WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY source_year, source_month
                                 ORDER BY trips DESC, pickup_location, dropoff_location) AS INTEGER) AS route_rank
    FROM routes
)
SELECT source_year, source_month, route_rank, pickup_location, dropoff_location, trips
FROM ranked WHERE route_rank <= 10
"""

HOURLY_DEMAND_PROFILE_SQL = TRIP_CTES + """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       COUNT(*) AS trips, AVG(minutes) AS avg_duration_minutes, AVG(CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM valid GROUP BY 1, 2
"""

FACT_QUALITY_REPORT_SQL = TRIP_CTES + """
SELECT COUNT(*) FILTER (WHERE vendorid IS NULL) AS null_vendors,
       COUNT(*) FILTER (WHERE payment_type IS NULL) AS null_payments,
       COUNT(*) FILTER (WHERE minutes <= 0) AS invalid_duration,
       COUNT(*) FILTER (WHERE minutes > 180) AS over_180_mins,
       COUNT(*) FILTER (WHERE trip_distance > 100) AS over_100_miles,
       COUNT(*) FILTER (WHERE total_amount > 500) AS over_500_amount,
       COUNT(*) FILTER (WHERE CAST(round_even(passenger_count, 0) AS INTEGER) > 6) AS over_6_passengers,
       CAST(ROUND(MIN(CAST(trip_distance AS DOUBLE)), 2) AS DECIMAL(18,2)) AS min_distance,
       CAST(ROUND(MAX(CAST(total_amount AS DOUBLE)), 2) AS DECIMAL(18,2)) AS max_amount,
       CAST(ROUND(AVG(minutes), 2) AS DECIMAL(18,2)) AS avg_duration_mins
FROM valid
"""

RAW_QUALITY_REPORT_SQL = TRIP_CTES + """
SELECT source_year, source_month, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE vendorid IS NULL) AS null_vendors,
       COUNT(*) FILTER (WHERE payment_type IS NULL) AS null_payments,
       CAST(ROUND(MIN(CAST(trip_distance AS DOUBLE)), 2) AS DECIMAL(18,2)) AS min_distance,
       CAST(ROUND(MAX(CAST(total_amount AS DOUBLE)), 2) AS DECIMAL(18,2)) AS max_amount
FROM raw GROUP BY 1, 2
"""

RAW_MONTH_INVENTORY_SQL = TRIP_CTES + """
SELECT source_year AS year, source_month AS month, COUNT(*) AS row_count
FROM raw GROUP BY 1, 2 ORDER BY 1, 2
"""

REJECTED_TRIP_REASONS_SQL = TRIP_CTES + """
, flagged AS (
    SELECT source_year, source_month,
           NOT coalesce(trip_distance > 0 AND trip_distance <= 100, FALSE) AS d,
           NOT coalesce(fare_amount > 0 AND fare_amount <= 500, FALSE) AS f,
           NOT coalesce(total_amount > 0 AND total_amount <= 500, FALSE) AS t,
           NOT coalesce(passenger_count BETWEEN 1 AND 6, FALSE) AS p,
           NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                        AND tpep_dropoff_datetime > tpep_pickup_datetime, FALSE) AS ts,
           NOT coalesce(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0
                        BETWEEN 1 AND 180, FALSE) AS du
    FROM raw
)
SELECT source_year, source_month, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE d) AS bad_distance, COUNT(*) FILTER (WHERE f) AS bad_fare,
       COUNT(*) FILTER (WHERE t) AS bad_total, COUNT(*) FILTER (WHERE p) AS bad_passengers,
       COUNT(*) FILTER (WHERE ts) AS bad_timestamps, COUNT(*) FILTER (WHERE du) AS bad_duration,
       COUNT(*) FILTER (WHERE d OR f OR t OR p OR ts OR du) AS rejected
FROM flagged GROUP BY 1, 2
"""

DUPLICATE_TRIP_REPORT_SQL = TRIP_CTES + """
, copies AS (
    SELECT source_year, source_month, COUNT(*) AS n
    FROM raw
    GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
             pulocationid, dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
             source_year, source_month
)
SELECT source_year, source_month, SUM(n) AS total_rows, COUNT(*) AS distinct_rows,
       SUM(n) - COUNT(*) AS duplicate_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM copies GROUP BY 1, 2
"""

LATE_TRIP_REPORT_SQL = TRIP_CTES + """
SELECT source_year, source_month, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(source_year, source_month, 1, 0, 0, 0)) AS pickup_before,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(source_year, source_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS pickup_after,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup
FROM raw GROUP BY 1, 2
"""

CHECK_SOURCE_YEAR_RANGE_SQL = TRIP_CTES + """
, months AS (SELECT DISTINCT source_year, source_month FROM raw)
SELECT COUNT(*) AS months,
       COUNT(*) FILTER (WHERE source_year IS NULL OR source_year NOT BETWEEN 2015 AND 2025) AS failing_months,
       COUNT(*) FILTER (WHERE source_year IS NULL OR source_year NOT BETWEEN 2015 AND 2025) = 0 AND COUNT(*) > 0 AS passed
FROM months
"""

DIMENSION_ROW_COUNTS_SQL = TRIP_CTES + """
SELECT 'dim_vendor' AS dimension, COUNT(DISTINCT CAST(round_even(vendorid, 0) AS INTEGER)) AS members FROM raw
UNION ALL SELECT 'dim_payment_type', COUNT(DISTINCT CAST(round_even(payment_type, 0) AS INTEGER)) FROM raw
UNION ALL SELECT 'dim_pickup_location', COUNT(DISTINCT CAST(round_even(pulocationid, 0) AS INTEGER)) FROM raw
UNION ALL SELECT 'dim_dropoff_location', COUNT(DISTINCT CAST(round_even(dolocationid, 0) AS INTEGER)) FROM raw
"""

FILTER_VALID_TRIPS_SQL = TRIP_CTES + """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       pulocationid, dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
       source_year, source_month
FROM valid
"""

# ---------------------------------------------------------------------------
# Landed files, staging and zones

SCAN_MONTHLY_TRIPS_SQL = """
SELECT CAST(VendorID AS TINYINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(CASE WHEN lower(CAST(passenger_count AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE passenger_count END AS FLOAT) AS passenger_count,
       CAST(CASE WHEN lower(CAST(trip_distance AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS FLOAT) AS trip_distance,
       CAST(CASE WHEN lower(CAST(RatecodeID AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE RatecodeID END AS FLOAT) AS RatecodeID,
       CAST(PULocationID AS FLOAT) AS PULocationID, CAST(DOLocationID AS FLOAT) AS DOLocationID,
       CAST(payment_type AS FLOAT) AS payment_type,
       CAST(CASE WHEN lower(CAST(fare_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS FLOAT) AS fare_amount,
       CAST(CASE WHEN lower(CAST(tip_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS FLOAT) AS tip_amount,
       CAST(CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END AS FLOAT) AS tolls_amount,
       CAST(CASE WHEN lower(CAST(total_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_amount END AS FLOAT) AS total_amount,
       CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS SMALLINT) AS source_year,
       CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS TINYINT) AS source_month
FROM taxi_trips
WHERE CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) BETWEEN 2015 AND 2017
"""

UNION_DELIVERIES_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, delivery_file, CAST(NULL AS DOUBLE) AS airport_fee
FROM taxi_trips
UNION ALL
SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, delivery_file, airport_fee
FROM trip_resends
"""

SKIPPED_MONTHS_SQL = """
WITH spine AS (
    SELECT y AS year, m AS month FROM range(2015, 2018) t(y), range(1, 13) s(m)
), landed AS (
    SELECT DISTINCT CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS year,
                    CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS month
    FROM taxi_trips
)
SELECT printf('%04d-%02d', year, month) AS label, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       'missing' AS reason
FROM spine WHERE (year, month) NOT IN (SELECT (year, month) FROM landed)
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM taxi_trips
ORDER BY tpep_pickup_datetime NULLS FIRST, VendorID NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
         payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
         tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
         total_amount NULLS FIRST, delivery_file NULLS FIRST
LIMIT 5
"""

SNAPSHOT_LOAD_TRIPS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, delivery_file
FROM taxi_trips
"""

_STAGED = """
staged AS (
    SELECT CAST(round_even(CAST(VendorID AS DOUBLE), 0) AS INTEGER) AS vendor_id,
           tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(round_even(CASE WHEN lower(CAST(passenger_count AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS passengers_count,
           CAST(CASE WHEN lower(CAST(trip_distance AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS DECIMAL(10,2)) AS trip_distance,
           CAST(round_even(CAST(PULocationID AS DOUBLE), 0) AS INTEGER) AS pickup_location,
           CAST(round_even(CAST(DOLocationID AS DOUBLE), 0) AS INTEGER) AS dropoff_location,
           CAST(round_even(CASE WHEN lower(CAST(RatecodeID AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE RatecodeID END, 0) AS INTEGER) AS rate_code_id,
           CAST(round_even(CAST(payment_type AS DOUBLE), 0) AS INTEGER) AS payment_type,
           CAST(CASE WHEN lower(CAST(fare_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS DECIMAL(10,2)) AS fare_amount,
           CAST(CASE WHEN lower(CAST(tip_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS DECIMAL(10,2)) AS tip_amount,
           CAST(CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE tolls_amount END AS DECIMAL(10,2)) AS tolls_amount,
           CAST(CASE WHEN lower(CAST(total_amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_amount END AS DECIMAL(10,2)) AS total_amount,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_minutes
    FROM delivered
),
zones AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('NA', 'N/A') THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone IN ('NA', 'N/A') THEN NULL ELSE Zone END AS zone_name,
           CASE WHEN service_zone IN ('NA', 'N/A') THEN NULL ELSE service_zone END AS service_zone
    FROM taxi_zones
),
zoned AS (
    SELECT s.*, pz.zone_name AS pickup_location_name, dz.zone_name AS dropoff_location_name,
           pz.borough AS pickup_borough, dz.borough AS dropoff_borough
    FROM staged s
    JOIN zones pz ON s.pickup_location = pz.location_id
    JOIN zones dz ON s.dropoff_location = dz.location_id
    WHERE s.passengers_count IS NOT NULL
)
"""

_DELIVERED_ONLY = TRIP_CTES[: TRIP_CTES.index("raw AS (")].rstrip().rstrip(",")
ZONE_CTES = _DELIVERED_ONLY + ",\n" + _STAGED

STAGE_TRIPS_SQL = ZONE_CTES + "SELECT * FROM staged\n"

STAGE_ZONES_SQL = ZONE_CTES + "SELECT * FROM zones\n"

LOAD_ZONES_SQL = """
SELECT LocationID AS locationid,
       CASE WHEN Borough IN ('NA', 'N/A') THEN NULL ELSE Borough END AS borough,
       CASE WHEN Zone IN ('NA', 'N/A') THEN NULL ELSE Zone END AS _zone,
       CASE WHEN service_zone IN ('NA', 'N/A') THEN NULL ELSE service_zone END AS service_zone
FROM taxi_zones
"""

BUILD_ZONED_TRIPS_SQL = ZONE_CTES + """
SELECT vendor_id, pickup_ts, dropoff_ts, passengers_count, trip_distance, pickup_location, dropoff_location,
       rate_code_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes,
       pickup_location_name, dropoff_location_name
FROM zoned
"""

CHECK_ZONED_NOT_NULL_SQL = ZONE_CTES + """
, counts AS (
    SELECT COUNT(*) FILTER (WHERE pickup_ts IS NULL) AS a, COUNT(*) FILTER (WHERE dropoff_ts IS NULL) AS b,
           COUNT(*) FILTER (WHERE pickup_location IS NULL) AS c, COUNT(*) FILTER (WHERE passengers_count IS NULL) AS d
    FROM zoned
)
SELECT 'pickup_ts' AS column_name, a AS failing_rows, a = 0 AS passed FROM counts
UNION ALL SELECT 'dropoff_ts', b, b = 0 FROM counts
UNION ALL SELECT 'pickup_location', c, c = 0 FROM counts
UNION ALL SELECT 'passengers_count', d, d = 0 FROM counts
"""

CHECK_PICKUP_ZONE_RELATIONSHIP_SQL = ZONE_CTES + """
SELECT pickup_location, COUNT(*) AS failing_rows
FROM staged
WHERE pickup_location IS NOT NULL AND pickup_location NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 1
"""

CHECK_PASSENGER_ACCEPTED_VALUES_SQL = ZONE_CTES + """
SELECT passengers_count, COUNT(*) AS failing_rows
FROM zoned
WHERE passengers_count IS NOT NULL AND passengers_count NOT BETWEEN 0 AND 10
GROUP BY 1
"""

BOROUGH_FLOW_MATRIX_SQL = ZONE_CTES + """
SELECT pickup_borough, dropoff_borough, COUNT(*) AS trips, AVG(trip_duration_minutes) AS avg_duration_minutes,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM zoned GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Raw loads

_RAW_SELECT = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       pulocationid, dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
       source_year, source_month
"""

INGEST_RAW_TRIPS_SQL = TRIP_CTES + _RAW_SELECT + "FROM raw WHERE source_year BETWEEN 2015 AND 2017\n"

RELOAD_REVISED_MONTHS_SQL = TRIP_CTES + _RAW_SELECT + """
FROM raw WHERE (source_year, source_month) IN (
    SELECT DISTINCT (CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER),
                     CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER))
    FROM trip_resends)
"""

RESUME_MONTH_PLAN_SQL = """
WITH stored AS (
    SELECT CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS y,
           CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS m, COUNT(*) AS n
    FROM taxi_trips GROUP BY 1, 2
), incoming AS (
    SELECT CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS y,
           CAST(regexp_extract(delivery_file, '^trips_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS m, COUNT(*) AS n
    FROM trip_resends GROUP BY 1, 2
), joined AS (
    SELECT i.y, i.m, coalesce(s.n, 0) AS stored_rows, i.n AS incoming_rows
    FROM incoming i LEFT JOIN stored s ON i.y = s.y AND i.m = s.m
)
SELECT y AS source_year, m AS source_month, stored_rows, incoming_rows,
       CASE WHEN stored_rows = 0 THEN 'fresh' WHEN stored_rows >= incoming_rows THEN 'skip' ELSE 'resume' END AS action,
       CASE WHEN stored_rows >= incoming_rows AND stored_rows > 0 THEN stored_rows ELSE incoming_rows END AS rows_after
FROM joined
"""

BACKFILL_TRIPS_SQL = TRIP_CTES + """
, r AS (SELECT source_year, source_month, COUNT(*) AS raw_rows FROM raw WHERE source_year BETWEEN 2015 AND 2017 GROUP BY 1, 2),
f AS (SELECT source_year, source_month, COUNT(*) AS fact_rows FROM valid WHERE source_year BETWEEN 2015 AND 2017 GROUP BY 1, 2)
SELECT r.source_year, r.source_month, r.raw_rows, coalesce(f.fact_rows, 0) AS fact_rows
FROM r LEFT JOIN f USING (source_year, source_month)
"""

CHECK_SOURCE_READY_SQL = TRIP_CTES + """
SELECT TRUE AS table_exists, COUNT(*) AS row_count, COUNT(*) > 0 AS ready FROM raw
"""

QUARANTINE_REJECTED_TRIPS_SQL = TRIP_CTES + """
, flagged AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
           pulocationid, dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
           source_year, source_month,
           list_filter([
               CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance <= 100, FALSE) THEN 'distance' END,
               CASE WHEN NOT coalesce(fare_amount > 0 AND fare_amount <= 500, FALSE) THEN 'fare' END,
               CASE WHEN NOT coalesce(total_amount > 0 AND total_amount <= 500, FALSE) THEN 'total' END,
               CASE WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, FALSE) THEN 'passengers' END,
               CASE WHEN NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                                      AND tpep_dropoff_datetime > tpep_pickup_datetime, FALSE) THEN 'timestamps' END,
               CASE WHEN NOT coalesce(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0
                                      BETWEEN 1 AND 180, FALSE) THEN 'duration' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM raw
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

# ---------------------------------------------------------------------------
# Passenger manifest

UPPER_MEDIAN_SQL = """
WITH v AS (
    SELECT 'Age' AS column_name, CAST(Age AS DOUBLE) AS x FROM passengers WHERE Age IS NOT NULL AND NOT lower(CAST(Age AS VARCHAR)) IN ('nan', '-nan')
    UNION ALL SELECT 'Fare', CAST(Fare AS DOUBLE) FROM passengers WHERE Fare IS NOT NULL AND NOT lower(CAST(Fare AS VARCHAR)) IN ('nan', '-nan')
    UNION ALL SELECT 'Parch', CAST(Parch AS DOUBLE) FROM passengers WHERE Parch IS NOT NULL
    UNION ALL SELECT 'Pclass', CAST(Pclass AS DOUBLE) FROM passengers WHERE Pclass IS NOT NULL
    UNION ALL SELECT 'SibSp', CAST(SibSp AS DOUBLE) FROM passengers WHERE SibSp IS NOT NULL
    UNION ALL SELECT 'Survived', CAST(Survived AS DOUBLE) FROM passengers WHERE Survived IS NOT NULL
), ranked AS (
    SELECT column_name, x, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY x) - 1 AS pos,
           COUNT(*) OVER (PARTITION BY column_name) AS n
    FROM v
)
SELECT column_name, x AS upper_median, n AS non_missing FROM ranked WHERE pos = n // 2
"""

# ---------------------------------------------------------------------------
# Added reports

PAYMENT_MIX_BY_MONTH_SQL = TRIP_CTES + f"""
, per_label AS (
    SELECT source_year, source_month,
           CASE WHEN payment_type IS NULL THEN NULL ELSE {_PAYMENT_DESCRIPTION} END AS payment_description,
           COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM valid GROUP BY 1, 2, 3
)
SELECT source_year, source_month, payment_description, trips, revenue,
       trips / SUM(trips) OVER (PARTITION BY source_year, source_month) AS trip_share,
       CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER (PARTITION BY source_year, source_month) AS revenue_share
FROM per_label
"""

FACT_MONTH_RECONCILIATION_SQL = TRIP_CTES + """
, r AS (SELECT source_year, source_month, COUNT(*) AS raw_rows FROM raw GROUP BY 1, 2),
v AS (SELECT source_year, source_month, COUNT(*) AS fact_rows FROM valid GROUP BY 1, 2)
SELECT r.source_year, r.source_month, r.raw_rows, r.raw_rows - coalesce(v.fact_rows, 0) AS rejected_rows,
       coalesce(v.fact_rows, 0) AS fact_rows, TRUE AS balanced
FROM r LEFT JOIN v USING (source_year, source_month)
"""

# ---------------------------------------------------------------------------
# Landed-file profile

# Delivered columns in schema order, with their SQL type names.
_LANDED_COLUMNS = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("delivery_file", "string"),
]


def _missing_sql(column: str, sql_type: str) -> str:
    test = f"{column} IS NULL"
    if sql_type == "double":
        test += f" OR {nan_test(column)}"
    return f"COUNT(*) FILTER (WHERE {test})"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, {_missing_sql(c, t)} AS missing FROM taxi_trips"
    for i, (c, t) in enumerate(_LANDED_COLUMNS)
)

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, COUNT(*) AS row_count, "
    f"COUNT(*) - {_missing_sql(c, t)} AS non_missing FROM taxi_trips"
    for i, (c, t) in enumerate(_LANDED_COLUMNS)
)


# Adds and takes away one trip at each end, with a moment at every midnight.
PEAK_CONCURRENT_TRIPS_SQL = TRIP_CTES + """
, moments AS (
    SELECT tpep_pickup_datetime AS moment, 1 AS change FROM valid
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM valid
    UNION ALL
    SELECT DISTINCT CAST(CAST(t AS DATE) AS TIMESTAMP), 0
    FROM (SELECT tpep_pickup_datetime AS t FROM valid UNION ALL SELECT tpep_dropoff_datetime FROM valid)
),
levels AS (
    SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS under_way FROM moments GROUP BY moment
),
ranked AS (
    SELECT CAST(moment AS DATE) AS day, under_way, moment,
           ROW_NUMBER() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY under_way DESC, moment) AS place
    FROM levels
)
SELECT day, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_start FROM ranked WHERE place = 1 AND under_way > 0
"""

_BOTH_DELIVERIES_COLUMNS = {
    "VendorID": "BIGINT", "tpep_pickup_datetime": None, "tpep_dropoff_datetime": None, "passenger_count": "DOUBLE",
    "trip_distance": "DOUBLE", "RatecodeID": "DOUBLE", "store_and_fwd_flag": None, "PULocationID": "BIGINT",
    "DOLocationID": "BIGINT", "payment_type": "BIGINT", "fare_amount": "DOUBLE", "extra": "DOUBLE", "mta_tax": "DOUBLE",
    "tip_amount": "DOUBLE", "tolls_amount": "DOUBLE", "improvement_surcharge": "DOUBLE", "total_amount": "DOUBLE",
}


def _comparable(name: str, kind: str | None) -> str:
    if kind != "DOUBLE":
        return f"CAST({name} AS {kind}) AS {name}" if kind else name
    return f"CASE WHEN {nan_test(name)} THEN NULL ELSE CAST({name} AS DOUBLE) + 0.0 END AS {name}"


_COMPARED = ", ".join(_comparable(n, k) for n, k in _BOTH_DELIVERIES_COLUMNS.items())
DIFF_REDELIVERED_MONTHS_SQL = f"""
SELECT delivery_file, {", ".join(_BOTH_DELIVERIES_COLUMNS)}, CAST(SUM(old) AS BIGINT) AS old_rows, CAST(SUM(1 - old) AS BIGINT) AS new_rows
FROM (
    SELECT delivery_file, {_COMPARED}, 1 AS old FROM taxi_trips WHERE delivery_file IN (SELECT delivery_file FROM trip_resends)
    UNION ALL
    SELECT delivery_file, {_COMPARED}, 0 FROM trip_resends WHERE delivery_file IN (SELECT delivery_file FROM taxi_trips)
)
GROUP BY ALL HAVING SUM(old) <> SUM(1 - old)
"""

ZONE_DAY_MART_SQL = TRIP_CTES + """
, span AS (
    SELECT MIN(make_date(source_year, source_month, 1)) AS first_day,
           MAX(make_date(source_year, source_month, 1)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS last_day
    FROM valid
),
grid AS (
    SELECT DISTINCT CAST(LocationID AS INTEGER) AS location_id, CAST(d AS DATE) AS day
    FROM taxi_zones, (SELECT UNNEST(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM span)
),
picked AS (
    SELECT pulocationid AS id, CAST(tpep_pickup_datetime AS DATE) AS day, COUNT(*) AS n,
           SUM(CAST(total_amount AS DECIMAL(18,2))) AS revenue
    FROM valid GROUP BY ALL
),
dropped AS (
    SELECT dolocationid AS id, CAST(tpep_dropoff_datetime AS DATE) AS day, COUNT(*) AS n FROM valid GROUP BY ALL
)
SELECT g.location_id, g.day, COALESCE(p.n, 0) AS pickups, COALESCE(d.n, 0) AS dropoffs,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       AVG(COALESCE(p.n, 0)) OVER (PARTITION BY g.location_id ORDER BY g.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pickups_7d_mean
FROM grid g
LEFT JOIN picked p ON p.id = g.location_id AND p.day = g.day
LEFT JOIN dropped d ON d.id = g.location_id AND d.day = g.day
"""

# The mart keeps the full precision of the delivered numbers.
TRIP_MART_SQL = TRIP_CTES.replace(" AS FLOAT)", " AS DOUBLE)") + f"""
, zones AS (
    SELECT * FROM (
        SELECT CAST(LocationID AS INTEGER) AS id,
               CASE WHEN Zone NOT IN ('NA', 'N/A') THEN Zone END AS zone,
               CASE WHEN Borough NOT IN ('NA', 'N/A') THEN Borough END AS borough
        FROM taxi_zones
    ) QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY zone NULLS LAST, borough NULLS LAST) = 1
)
SELECT source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime, minutes AS trip_duration_minutes,
       CASE WHEN vendorid IS NOT NULL THEN {_VENDOR_NAME} END AS vendor_name,
       CASE WHEN payment_type IS NOT NULL THEN {_PAYMENT_DESCRIPTION} END AS payment_description,
       CAST(pulocationid AS INTEGER) AS pickup_location, p.zone AS pickup_zone, p.borough AS pickup_borough,
       CAST(dolocationid AS INTEGER) AS dropoff_location, d.zone AS dropoff_zone, d.borough AS dropoff_borough,
       CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       CAST(total_amount AS DOUBLE) AS total_amount
FROM valid LEFT JOIN zones p ON p.id = pulocationid LEFT JOIN zones d ON d.id = dolocationid
"""

STREAM_ZONE_DEMAND_SQL = TRIP_CTES.replace("trip_resends", "(SELECT * FROM taxi_trips WHERE FALSE)") + """
SELECT CAST(pulocationid AS INTEGER) AS pickup_location, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid WHERE pulocationid IS NOT NULL GROUP BY ALL
"""

_CODES = {"dim_vendor": "vendorid", "dim_payment_type": "payment_type", "dim_pickup_location": "pulocationid", "dim_dropoff_location": "dolocationid"}
PUBLISHED_COUNTS_SQL = TRIP_CTES + """
SELECT 'raw' AS layer, 'taxi_trips' AS table_name, COUNT(*) AS row_count FROM raw
UNION ALL SELECT 'bronze', 'stg_taxi_trips', COUNT(*) FROM raw
UNION ALL SELECT 'raw', 'zones', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'bronze', 'stg_zones', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'silver', 'int_taxi_trips_zones_joined', COUNT(*)
    FROM raw JOIN taxi_zones p ON p.LocationID = raw.pulocationid JOIN taxi_zones d ON d.LocationID = raw.dolocationid
    WHERE passenger_count IS NOT NULL
UNION ALL SELECT 'clean', 'fact_trips', COUNT(*) FROM valid
""" + "".join(f"UNION ALL SELECT 'clean', '{name}', COUNT(DISTINCT {code}) FROM raw\n" for name, code in _CODES.items())
