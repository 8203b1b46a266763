"""Daily demand per zone without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.plans import trips
from stowage.plans.warehouse import Warehouse, new_warehouse
from stowage.sinks import materialize


def calendar(facts: DataFrame) -> DataFrame:
    """``day``: every date from the first to the last load month of ``facts``, both whole."""
    month = F.make_date("source_year", "source_month", F.lit(1))
    span = facts.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first IS NOT NULL")
    return span.select(F.explode(F.sequence("first", F.last_day("last"))).alias("day"))


def zone_days(facts: DataFrame, zones: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Per zone of ``zones (LocationID)`` and calendar date: pickups, dropoffs, revenue and trailing mean.

    ``facts`` are fact-shaped rows with natural codes.  Dates without trips
    hold 0, and the mean covers this date and those before it, fewer at the
    calendar's start.  Trips are counted per zone and date before they meet
    the grid, which has one row per zone and date however many trips there are.
    """
    picked = facts.groupBy(F.col("pickup_id").alias("location_id"), F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("pickups"), F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("revenue")
    )
    dropped = facts.groupBy(F.col("dropoff_id").alias("location_id"), F.to_date("tpep_dropoff_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("dropoffs")
    )
    grid = zones.select(F.col("LocationID").cast("int").alias("location_id")).where("location_id IS NOT NULL").distinct()
    # A calendar has a few thousand dates at most, so pairing it with the zones is a small broadcast.
    grid = grid.join(F.broadcast(calendar(facts)))
    found = grid.join(picked, ["location_id", "day"], "left").join(dropped, ["location_id", "day"], "left")
    trailing = Window.partitionBy("location_id").orderBy("day").rowsBetween(1 - trailing_days, 0)
    pickups = F.coalesce("pickups", F.lit(0))
    return found.select(
        "location_id",
        "day",
        pickups.alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).alias("dropoffs"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.avg(pickups).over(trailing).alias(f"pickups_{trailing_days}d_mean"),
    )


def build_zone_day_mart(facts: DataFrame, zones: DataFrame, wh: Warehouse) -> DataFrame:
    """Store :func:`zone_days` as the table ``zone_days`` and return it."""
    return materialize(zone_days(facts, zones), "zone_days", "gold", path=wh.report("zone_days"))


def build_zone_day_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = trips.fact_trips(trips.valid_trips(trips.raw_trips(spark, data_dir)))
    return build_zone_day_mart(facts, trips.zone_lookup(spark, data_dir), new_warehouse(spark, "zone-days"))
