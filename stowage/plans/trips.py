"""Trip-record preset: column lists, types, cleaning limits and labels, and
the DataFrames every trip job starts from.

Raw trips are the latest delivery of each monthly file, conformed to the raw
table: lower-cased source names, narrow types, NaN as NULL and the load unit
(``source_year``, ``source_month``) parsed from the delivered file's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import decode, file_month, file_year, nan_to_null, to_int_half_even, wall_minutes
from stowage.operators.rules import Rule, keep_passing
from stowage.sources.deliveries import latest_deliveries

# The 13 delivered columns the warehouse keeps, under their source names.
SOURCE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]
FILE_COLUMN = "delivery_file"
PARTITION_COLUMNS = ["source_year", "source_month"]

# Raw table types.  Measures and nullable codes are stored as float.
RAW_TYPES = {
    "vendorid": "smallint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "float",
    "trip_distance": "float",
    "ratecodeid": "float",
    "pulocationid": "float",
    "dolocationid": "float",
    "payment_type": "float",
    "fare_amount": "float",
    "tip_amount": "float",
    "tolls_amount": "float",
    "total_amount": "float",
    "source_year": "int",
    "source_month": "int",
}
RAW_COLUMNS = list(RAW_TYPES)

# Narrow in-flight types of a monthly scan, before the raw table's types.
SCAN_TYPES = {
    "VendorID": "tinyint",
    "passenger_count": "float",
    "trip_distance": "float",
    "RatecodeID": "float",
    "PULocationID": "float",
    "DOLocationID": "float",
    "payment_type": "float",
    "fare_amount": "float",
    "tip_amount": "float",
    "tolls_amount": "float",
    "total_amount": "float",
}

# Labels of the vendor and payment dimensions; other codes are "Unknown".
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
PAYMENT_DESCRIPTIONS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown", 6: "Voided Trip"}
UNKNOWN_LABEL = "Unknown"

# Cleaning limits of the fact load.
MAX_DISTANCE_MILES = 100
MAX_AMOUNT = 500
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6
MIN_MINUTES, MAX_MINUTES = 1, 180

# The star's load-unit years must lie in this range.
YEAR_RANGE = (2015, 2025)
# Delivered months the trip jobs expect: years 2015 up to, not including, 2018.
SPINE_START_YEAR, SPINE_END_YEAR = 2015, 2018


def duration_minutes(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    return wall_minutes(pickup, dropoff)


def _between_open_low(c: str, high: float) -> Column:
    return (F.col(c) > 0) & (F.col(c) <= high)


# Rules of the fact load, in reporting order.  Tips, tolls, codes and whether
# the pickup lies in the load month are not tested.
TRIP_RULES = [
    Rule("distance", lambda: _between_open_low("trip_distance", MAX_DISTANCE_MILES)),
    Rule("fare", lambda: _between_open_low("fare_amount", MAX_AMOUNT)),
    Rule("total", lambda: _between_open_low("total_amount", MAX_AMOUNT)),
    Rule("passengers", lambda: F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS)),
    Rule(
        "timestamps",
        lambda: F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
    ),
    Rule("duration", lambda: duration_minutes().between(MIN_MINUTES, MAX_MINUTES)),
]


def vendor_name(code: Column) -> Column:
    return decode(code, VENDOR_NAMES, UNKNOWN_LABEL)


def payment_description(code: Column) -> Column:
    return decode(code, PAYMENT_DESCRIPTIONS, UNKNOWN_LABEL)


# ---------------------------------------------------------------------------
# Starting DataFrames


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "taxi_trips")


def re_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_resends")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "taxi_zones")


def delivered_trips(first: DataFrame, later: DataFrame) -> DataFrame:
    """Every row of the latest delivery of each monthly file, source names and types."""
    return latest_deliveries(first, later, FILE_COLUMN)


def conform_raw(delivered: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Delivered rows shaped as the raw table (see ``RAW_TYPES``); ``carry``
    columns (lower-case names) are passed through after them."""
    carry = carry or []
    floating = {f.name for f in delivered.schema.fields if f.dataType.typeName() in ("double", "float")}
    cols = []
    for name in SOURCE_COLUMNS:
        value = nan_to_null(name) if name in floating else F.col(name)
        target = name.lower()
        cols.append(value.cast(RAW_TYPES[target]).alias(target))
    cols.append(file_year(FILE_COLUMN).alias("source_year"))
    cols.append(file_month(FILE_COLUMN).alias("source_month"))
    return delivered.select(*cols, *carry)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips from the delivered tables under ``data_dir``."""
    return conform_raw(delivered_trips(first_deliveries(spark, data_dir), re_deliveries(spark, data_dir)))


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw trips that pass every rule of ``TRIP_RULES``; duplicates kept."""
    return keep_passing(raw, TRIP_RULES)


def fact_trips(valid: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Fact-shaped rows of valid raw trips, carrying natural codes.

    Codes are rounded half to even to int (``vendor_id``, ``payment_id``,
    ``pickup_id``, ``dropoff_id``); measures are the raw floats widened to
    double; the passenger count is rounded half to even.  ``carry`` columns
    are passed through unchanged.
    """
    return valid.select(
        *(carry or []),
        to_int_half_even("vendorid").alias("vendor_id"),
        to_int_half_even("payment_type").alias("payment_id"),
        to_int_half_even("pulocationid").alias("pickup_id"),
        to_int_half_even("dolocationid").alias("dropoff_id"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_minutes().alias("trip_duration_minutes"),
        *[F.col(c).cast("double").alias(c) for c in ("trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount")],
        to_int_half_even("passenger_count").alias("passenger_count"),
        "source_year",
        "source_month",
    )


# Stored fact table columns, in order.
FACT_COLUMNS = [
    "trip_key",
    "vendor_key",
    "payment_key",
    "pickup_key",
    "dropoff_key",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_duration_minutes",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "passenger_count",
    "source_year",
    "source_month",
]


# Stored table schemas.
RAW_SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_TYPES.items())
FACT_SCHEMA = (
    "trip_key bigint, vendor_key int, payment_key int, pickup_key int, dropoff_key int, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_duration_minutes double, "
    "trip_distance double, fare_amount double, tip_amount double, tolls_amount double, total_amount double, "
    "passenger_count int, source_year int, source_month int"
)
