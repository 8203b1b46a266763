"""Whole-file snapshot loads and median imputation of a passenger manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.conform import rename_columns, select_columns
from stowage.operators.stats import fill_with_upper_median, upper_median
from stowage.plans import trips
from stowage.plans.warehouse import new_warehouse
from stowage.settings import new_work_dir
from stowage.sinks import replace_table, write_csv

# Column renames of a snapshot load, applied after lower-casing.
SNAPSHOT_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
# Every written file holds at most this many rows.
SNAPSHOT_BATCH_ROWS = 500_000

# Numeric manifest columns kept and imputed.
PASSENGER_NUMERIC = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]


def snapshot_load(spark: SparkSession, df: DataFrame, target: str, batch_rows: int = SNAPSHOT_BATCH_ROWS) -> DataFrame:
    """Replace ``target`` with every row of ``df``: names lower-cased and
    renamed, nothing cast or added, written in files of at most ``batch_rows``
    rows.  Returns the target read back."""
    replace_table(rename_columns(df, SNAPSHOT_RENAMES), target, max_records_per_file=batch_rows)
    return spark.read.parquet(target)


def impute_and_export(spark: SparkSession, df: DataFrame, target: str, columns: list[str] = PASSENGER_NUMERIC) -> DataFrame:
    """Keep ``columns``, fill missing values with each column's upper median,
    write CSV with a header to ``target``; returns the CSV read back with the
    kept schema."""
    kept = select_columns(df, columns)
    filled = fill_with_upper_median(kept, columns)
    write_csv(filled, target)
    return spark.read.option("header", True).schema(kept.schema).csv(target)


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def snapshot_load_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "snapshot")
    return snapshot_load(spark, trips.first_deliveries(spark, data_dir), wh.table("raw", "ny_taxi_trips"))


def impute_and_export_passengers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_work_dir(spark, "passengers-clean")
    return impute_and_export(spark, trips.read_input(spark, data_dir, "passengers"), target)


def upper_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upper_median(trips.read_input(spark, data_dir, "passengers"), PASSENGER_NUMERIC)
