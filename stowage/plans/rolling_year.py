"""Figures of any twelve months from one small summary per load month.

A summary holds a month's trip count and two sketches of fixed size: distinct
routes (HyperLogLog) and durations (KLL quantiles).  Summaries merge, so a
year's figures never read trips, and a re-delivered month renews only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.plans import trips
from stowage.plans.raw_load import Month, month_filter
from stowage.plans.warehouse import Warehouse, new_warehouse
from stowage.sinks import empty_partitions, overwrite_partitions
from stowage.sources.files import table_exists

# Routes: standard error 0.8 % with 2**14 buckets.  Durations: rank error below 0.5 %.
ROUTE_BITS = 14
DURATION_ITEMS = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SUMMARY_SCHEMA = "trips bigint, routes binary, durations binary, source_year int, source_month int"


def summarize_months(facts: DataFrame) -> DataFrame:
    """One mergeable summary per load month of fact-shaped rows; sketches are built on each task first."""
    both = F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull()
    route = F.when(both, F.shiftleft(F.col("pickup_id").cast("long"), 32).bitwiseXOR(F.col("dropoff_id").cast("long")))
    return facts.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
        F.kll_sketch_agg_double("trip_duration_minutes", DURATION_ITEMS).alias("durations"),
    )


def store_summaries(facts: DataFrame, wh: Warehouse, months: list[Month] | None = None) -> None:
    """Store the summaries of the months in ``facts``, each in place of its earlier one.

    ``months`` names the load months that ``facts`` stands for; those that no
    longer have a fact trip lose their summary.
    """
    path = wh.report("month_summaries")
    summaries = summarize_months(facts)
    overwrite_partitions(summaries, path, trips.PARTITION_COLUMNS)
    if months:
        renewed = facts.where(month_filter(months)).select(*trips.PARTITION_COLUMNS).distinct().collect()
        gone = sorted(set(months) - {tuple(r) for r in renewed})
        empty_partitions(summaries, path, [{"source_year": y, "source_month": m} for y, m in gone])


def read_summaries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    path = wh.report("month_summaries")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], SUMMARY_SCHEMA)


def rolling_year(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Trips, distinct routes and duration quantiles of the ``months`` calendar months up to each stored one."""
    at = F.col("source_year") * 12 + F.col("source_month") - 1
    own = summaries.select(F.explode(F.sequence(at, at + months - 1)).alias("month"), "trips", "routes", "durations")
    merged = own.join(summaries.select(at.alias("month")), "month").groupBy("month").agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("routes_est"),
        F.kll_merge_agg_double("durations", DURATION_ITEMS).alias("durations"),
    )
    return merged.select(
        F.floor(F.col("month") / 12).cast("int").alias("source_year"),
        (F.col("month") % 12 + 1).cast("int").alias("source_month"),
        "trips",
        "routes_est",
        *[F.kll_sketch_get_quantile_double("durations", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )


def rolling_year_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the first deliveries, renewed for the re-delivered months, then merged over twelve months."""
    wh = new_warehouse(spark, "rolling-year")
    first, later = trips.conform_raw(trips.first_deliveries(spark, data_dir)), trips.conform_raw(trips.re_deliveries(spark, data_dir))
    store_summaries(trips.fact_trips(trips.valid_trips(first)), wh)
    months = [tuple(r) for r in later.select(*trips.PARTITION_COLUMNS).distinct().collect()]
    store_summaries(trips.fact_trips(trips.valid_trips(later)), wh, months)
    return rolling_year(read_summaries(spark, wh))
