"""Staged trip and zone models, trips joined to zone names, and their tests.

Staging keeps every raw trip and only renames and types: codes to int
(rounded half to even), money and distance to ``decimal(10,2)``, plus the
wall-clock duration.  Zones are a lookup that does not grow with the trips;
it is broadcast after its size is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import to_cents, to_int_half_even, wall_minutes
from stowage.operators import checks
from stowage.operators.conform import nans_to_nulls, normalize_names
from stowage.operators.joins import broadcast_if_small
from stowage.plans import trips
from stowage.plans.warehouse import Warehouse
from stowage.sinks import materialize, replace_table
from stowage.sources.files import null_tokens_to_null

# Accepted passenger counts of the zoned trips.
ACCEPTED_PASSENGERS = list(range(0, 11))
ZONED_NOT_NULL = ["pickup_ts", "dropoff_ts", "pickup_location", "passengers_count"]


def raw_zones(lookup: DataFrame) -> DataFrame:
    """The delivered zone lookup as the raw zones table: ``locationid``,
    ``borough``, ``_zone``, ``service_zone``; whole 'NA' / 'N/A' texts as NULL."""
    cleaned = null_tokens_to_null(lookup)
    return cleaned.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("_zone"),
        F.col("service_zone").alias("service_zone"),
    )


def stage_zones(raw: DataFrame) -> DataFrame:
    """Staged zones: ``location_id`` int, ``borough``, ``zone_name``, ``service_zone``."""
    zone = "_zone" if "_zone" in raw.columns else "zone"
    return raw.select(
        F.col("locationid").cast("int").alias("location_id"),
        "borough",
        F.col(zone).alias("zone_name"),
        "service_zone",
    )


def stage_trips(trips_lower: DataFrame) -> DataFrame:
    """Staged trips from rows with lower-cased source names; no row is dropped."""
    return trips_lower.select(
        to_int_half_even("vendorid").alias("vendor_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_ts"),
        to_int_half_even("passenger_count").alias("passengers_count"),
        to_cents("trip_distance").alias("trip_distance"),
        to_int_half_even("pulocationid").alias("pickup_location"),
        to_int_half_even("dolocationid").alias("dropoff_location"),
        to_int_half_even("ratecodeid").alias("rate_code_id"),
        to_int_half_even("payment_type").alias("payment_type"),
        to_cents("fare_amount").alias("fare_amount"),
        to_cents("tip_amount").alias("tip_amount"),
        to_cents("tolls_amount").alias("tolls_amount"),
        to_cents("total_amount").alias("total_amount"),
        wall_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration_minutes"),
    )


def delivered_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest deliveries with lower-cased names and NaN as NULL, delivered types."""
    delivered = trips.delivered_trips(trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir))
    return normalize_names(nans_to_nulls(delivered))


def _zone_side(zones: DataFrame, role: str, extra: list[str]) -> DataFrame:
    cols = [F.col("location_id").alias(f"{role}_location"), F.col("zone_name").alias(f"{role}_location_name")]
    cols += [F.col(c).alias(f"{role}_{c}") for c in extra]
    return broadcast_if_small(zones.select(*cols))


def zoned_trips(staged: DataFrame, zones: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Staged trips with a passenger count whose pickup and dropoff both match a
    zone, with both zone names.  A zone id listed twice doubles its trips."""
    extra = extra or []
    joined = (
        staged.where(F.col("passengers_count").isNotNull())
        .join(_zone_side(zones, "pickup", extra), on="pickup_location", how="inner")
        .join(_zone_side(zones, "dropoff", extra), on="dropoff_location", how="inner")
    )
    return joined.select(*staged.columns, "pickup_location_name", "dropoff_location_name",
                         *[f"{r}_{c}" for r in ("pickup", "dropoff") for c in extra])


def borough_flow_matrix(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Zoned trips by pickup and dropoff borough: trips, mean duration, revenue.

    Trips are first aggregated per (pickup, dropoff) id pair, so the zone joins
    and the borough grouping see one row per pair, not one per trip.
    """
    pairs = (
        staged.where(F.col("passengers_count").isNotNull() & F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull())
        .groupBy("pickup_location", "dropoff_location")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("trip_duration_minutes").alias("_dur"),
            F.count("trip_duration_minutes").alias("_dur_n"),
            F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("_rev"),
        )
    )

    def side(role: str) -> DataFrame:
        return broadcast_if_small(
            zones.select(F.col("location_id").alias(f"{role}_location"), F.col("borough").alias(f"{role}_borough"))
        )

    joined = pairs.join(side("pickup"), on="pickup_location").join(side("dropoff"), on="dropoff_location")
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("_n").cast("bigint").alias("trips"),
        (F.sum("_dur") / F.sum("_dur_n")).alias("avg_duration_minutes"),
        F.sum("_rev").cast("decimal(18,2)").alias("revenue"),
    )


@dataclass
class ZonedBuild:
    zoned: DataFrame
    not_null: DataFrame
    relationship: DataFrame
    accepted_values: DataFrame


def build_zoned_trips(spark: SparkSession, wh: Warehouse, trips_lower: DataFrame, lookup: DataFrame) -> ZonedBuild:
    """Replace the raw zones, materialize staged trips and zones, store the
    zoned trips and run their tests; returns the stored table and the stored
    failing rows of each test."""
    load_zones(spark, wh, lookup)
    # Staged models are bronze (tables by default); the zoned model is silver,
    # stored as a table rather than the layer's default view.
    staged = materialize(stage_trips(trips_lower), "stg_taxi_trips", "bronze", path=wh.staged_trips)
    zones = materialize(stage_zones(spark.read.parquet(wh.raw_zones)), "stg_zones", "bronze", path=wh.staged_zones)
    zoned = materialize(zoned_trips(staged, zones), "int_taxi_trips_zones_joined", "silver", path=wh.zoned_trips, kind="table")
    tests = {
        "not_null": checks.not_null(zoned, ZONED_NOT_NULL),
        "relationship": checks.relationship(staged, "pickup_location", zones, "location_id"),
        "accepted_values": checks.accepted_values(zoned, "passengers_count", ACCEPTED_PASSENGERS),
    }
    stored = {name: materialize(rows, name, "gold", path=wh.report(f"zoned_{name}")) for name, rows in tests.items()}
    return ZonedBuild(zoned=zoned, **stored)


def load_zones(spark: SparkSession, wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """Replace the raw zones table with the lookup; returns it read back."""
    replace_table(raw_zones(lookup), wh.raw_zones)
    return spark.read.parquet(wh.raw_zones)


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trips(delivered_lower(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_zones(raw_zones(trips.zone_lookup(spark, data_dir)))


def stage_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)


def stage_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zones(spark, data_dir)


def check_zoned_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.not_null(zoned_trips(_staged(spark, data_dir), _zones(spark, data_dir)), ZONED_NOT_NULL)


def check_pickup_zone_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.relationship(_staged(spark, data_dir), "pickup_location", _zones(spark, data_dir), "location_id")


def check_passenger_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    zoned = zoned_trips(_staged(spark, data_dir), _zones(spark, data_dir))
    return checks.accepted_values(zoned, "passengers_count", ACCEPTED_PASSENGERS)


def borough_flow_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flow_matrix(_staged(spark, data_dir), _zones(spark, data_dir))


def load_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from stowage.plans.warehouse import new_warehouse

    return load_zones(spark, new_warehouse(spark, "zones"), trips.zone_lookup(spark, data_dir))


def build_zoned_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from stowage.plans.warehouse import new_warehouse

    built = build_zoned_trips(spark, new_warehouse(spark, "zoned"), delivered_lower(spark, data_dir), trips.zone_lookup(spark, data_dir))
    return built.zoned
