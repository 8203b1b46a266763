"""One wide table of fact trips with every name spelled out, for analysis without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import nan_to_null
from stowage.operators.joins import join_small
from stowage.plans import trips
from stowage.plans.warehouse import Warehouse, new_warehouse
from stowage.plans.zoned import raw_zones, stage_zones
from stowage.sinks.writers import replace_partitioned

MEASURES = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
MART_SCHEMA = (
    "source_year int, source_month int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_duration_minutes double, vendor_name string, payment_description string, pickup_location int, "
    "pickup_zone string, pickup_borough string, dropoff_location int, dropoff_zone string, dropoff_borough string, "
    "passenger_count int, trip_distance double, fare_amount double, tip_amount double, tolls_amount double, total_amount double"
)


def zone_names(lookup: DataFrame) -> DataFrame:
    """``location_id, zone, borough`` with one row per zone id.

    Of an id listed twice, the first zone name in code-point order counts, then
    the first borough; missing names come last.  So no trip is ever doubled.
    """
    zones = stage_zones(raw_zones(lookup)).where("location_id IS NOT NULL")
    order = [F.col("zone_name").isNull().alias("no_zone"), "zone_name", F.col("borough").isNull().alias("no_borough"), "borough"]
    first = zones.groupBy("location_id").agg(F.min(F.struct(*order)).alias("first"))
    return first.select("location_id", F.col("first.zone_name").alias("zone"), F.col("first.borough").alias("borough"))


def trip_mart(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact-shaped rows with natural codes, plus the names of their codes and zones.

    Every trip stays, once.  A missing code has no name, an unlisted code is
    'Unknown', and an unlisted zone has no names.  The zones are broadcast
    after they are counted, so no trip is shuffled.
    """
    named = facts.withColumns({
        "vendor_name": trips.vendor_name(F.col("vendor_id")),
        "payment_description": trips.payment_description(F.col("payment_id")),
    }).withColumnsRenamed({"pickup_id": "pickup_location", "dropoff_id": "dropoff_location"})
    names = zone_names(lookup)
    for end in ("pickup", "dropoff"):
        side = names.select(*[F.col(c).alias(f"{end}_{n}") for c, n in (("location_id", "location"), ("zone", "zone"), ("borough", "borough"))])
        named = join_small(named, side, f"{end}_location", "left")
    return named.to(facts.sparkSession.createDataFrame([], MART_SCHEMA).schema)


def facts_as_delivered(delivered: DataFrame) -> DataFrame:
    """Fact-shaped rows of delivered trips whose distance and amounts keep their full precision."""
    own = {f"own_{c}": nan_to_null(c) for c in MEASURES}
    raw = trips.conform_raw(delivered.withColumns(own), list(own))
    facts = trips.fact_trips(trips.valid_trips(raw), list(own))
    return facts.withColumns({c: F.col(f"own_{c}") for c in MEASURES}).drop(*own)


def build_trip_mart(facts: DataFrame, lookup: DataFrame, wh: Warehouse) -> DataFrame:
    """Store :func:`trip_mart` as the table ``trip_mart``, partitioned by load month, and return it."""
    path = wh.report("trip_mart")
    replace_partitioned(trip_mart(facts, lookup), path, trips.PARTITION_COLUMNS)
    stored = facts.sparkSession.read.schema(MART_SCHEMA).parquet(path)
    return stored.select(*[c.split()[0] for c in MART_SCHEMA.split(", ")])


def build_trip_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = trips.delivered_trips(trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir))
    facts = facts_as_delivered(delivered)
    return build_trip_mart(facts, trips.zone_lookup(spark, data_dir), new_warehouse(spark, "trip-mart"))
