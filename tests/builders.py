"""Small trip rows built by the tests.  Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DELIVERED_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, delivery_file string"
)
COLUMNS = [c.strip().split(" ")[0] for c in DELIVERED_SCHEMA.split(",")]

PICKUP = dt.datetime(2015, 1, 5, 10, 0, 0)

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": PICKUP,
    "tpep_dropoff_datetime": PICKUP + dt.timedelta(minutes=20),
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
    "delivery_file": "trips_2015-01.parquet",
}


def trip(**changes) -> tuple:
    """A valid trip with some values changed."""
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in COLUMNS)


def delivered(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


def month_file(year: int, month: int) -> str:
    return f"trips_{year:04d}-{month:02d}.parquet"
