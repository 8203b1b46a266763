"""Reports over trips: revenue, demand, quality, rejections, duplicates,
late rows and approximate statistics.

Report functions take DataFrames: raw trips (``trips.raw_trips``) or
fact-shaped rows carrying natural codes (``trips.fact_trips``).  Each
``*_job(spark, data_dir)`` reads the delivered tables under ``data_dir`` and
returns the report.  Aggregations run on codes first and decode labels on the
few aggregated rows, so trip rows are shuffled once at most, pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import round_half_up, to_int_half_even
from stowage.operators import checks, sketches
from stowage.operators.rules import failure_counts
from stowage.plans import trips

_CENTS = "decimal(18,2)"


def _revenue(c: str = "total_amount"):
    return F.sum(F.col(c).cast(_CENTS))


def _money(c):
    return c.cast(_CENTS)


# ---------------------------------------------------------------------------
# Fact reports


def revenue_by_vendor(facts: DataFrame) -> DataFrame:
    """``vendor_name``, ``total_ingresos``: revenue per vendor label; all
    unknown codes share one row, trips without a vendor are left out."""
    per_code = facts.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(_revenue().alias("r"))
    return (
        per_code.groupBy(trips.vendor_name(F.col("vendor_id")).alias("vendor_name"))
        .agg(_money(F.sum("r")).alias("total_ingresos"))
    )


def revenue_by_payment_type(facts: DataFrame) -> DataFrame:
    """``payment_description``, ``trips``, ``total_ingresos`` per payment label."""
    per_code = (
        facts.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("n"), _revenue().alias("r"))
    )
    return per_code.groupBy(trips.payment_description(F.col("payment_id")).alias("payment_description")).agg(
        F.sum("n").cast("bigint").alias("trips"), _money(F.sum("r")).alias("total_ingresos")
    )


def vendor_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Trips and revenue per load month and vendor label."""
    per_code = (
        facts.where(F.col("vendor_id").isNotNull())
        .groupBy(*trips.PARTITION_COLUMNS, "vendor_id")
        .agg(F.count(F.lit(1)).alias("n"), _revenue().alias("r"))
    )
    return per_code.groupBy(*trips.PARTITION_COLUMNS, trips.vendor_name(F.col("vendor_id")).alias("vendor_name")).agg(
        F.sum("n").cast("bigint").alias("trips"), _money(F.sum("r")).alias("total_ingresos")
    )


def monthly_trip_summary(facts: DataFrame) -> DataFrame:
    """Per load month: trips, revenue, mean distance, duration and fare, and tips over fares."""
    return facts.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("trips"),
        _money(_revenue()).alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_share"),
    )


def trips_by_pickup_zone(facts: DataFrame) -> DataFrame:
    """Trips, revenue and share of all counted trips per pickup zone id.

    The per-zone table is checkpointed to the shared checkpoint folder; its
    trip total is then summed to a single number, which divides each zone's
    trips.  Nothing is gathered into one task, however many ids the data has.
    """
    per_zone = (
        facts.where(F.col("pickup_id").isNotNull())
        .groupBy(F.col("pickup_id").alias("pickup_location"))
        .agg(F.count(F.lit(1)).alias("trips"), _money(_revenue()).alias("revenue"))
        .checkpoint(eager=True)
    )
    total = per_zone.agg(F.sum("trips")).first()[0] or 0
    return per_zone.withColumn("share", F.col("trips") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def top_routes_per_month(facts: DataFrame, top: int = 10) -> DataFrame:
    """Per load month, the ``top`` pickup-dropoff pairs by trips (ties by ids)."""
    routes = (
        facts.where(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
        .groupBy(*trips.PARTITION_COLUMNS, F.col("pickup_id").alias("pickup_location"), F.col("dropoff_id").alias("dropoff_location"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy(*trips.PARTITION_COLUMNS).orderBy(F.desc("trips"), "pickup_location", "dropoff_location")
    return (
        routes.withColumn("route_rank", F.row_number().over(w).cast("int"))
        .where(F.col("route_rank") <= top)
        .select(*trips.PARTITION_COLUMNS, "route_rank", "pickup_location", "dropoff_location", "trips")
    )


def hourly_demand_profile(facts: DataFrame) -> DataFrame:
    """Trips, mean duration and fare by pickup weekday (1 Monday .. 7 Sunday) and hour."""
    return facts.groupBy(
        (F.weekday("tpep_pickup_datetime") + 1).cast("int").alias("day_of_week"),
        F.hour("tpep_pickup_datetime").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def fact_quality_report(facts: DataFrame, vendor_key: str = "vendor_id", payment_key: str = "payment_id") -> DataFrame:
    """One row of counts and extremes over the whole fact, confirming the cleaning limits.

    Works on a stored fact (pass ``vendor_key``/``payment_key``) or on
    fact-shaped rows with codes.  On an empty fact the counts are 0 and the
    extremes NULL.
    """
    d = F.col("trip_duration_minutes")
    return facts.agg(
        F.count_if(F.col(vendor_key).isNull()).alias("null_vendors"),
        F.count_if(F.col(payment_key).isNull()).alias("null_payments"),
        F.count_if(d <= 0).alias("invalid_duration"),
        F.count_if(d > trips.MAX_MINUTES).alias("over_180_mins"),
        F.count_if(F.col("trip_distance") > trips.MAX_DISTANCE_MILES).alias("over_100_miles"),
        F.count_if(F.col("total_amount") > trips.MAX_AMOUNT).alias("over_500_amount"),
        F.count_if(F.col("passenger_count") > trips.MAX_PASSENGERS).alias("over_6_passengers"),
        round_half_up(F.min("trip_distance")).alias("min_distance"),
        round_half_up(F.max("total_amount")).alias("max_amount"),
        round_half_up(F.avg(d)).alias("avg_duration_mins"),
    )


def approx_duration_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per load month: exact trips and approximate p50, p90 and p99 durations."""
    return sketches.approx_quantiles(
        facts, trips.PARTITION_COLUMNS, "trip_duration_minutes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy, "trips"
    )


def pickup_heavy_hitters(facts: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per load month, pickup zones holding at least ``min_share`` of its trips."""
    hh = sketches.heavy_hitters(facts, trips.PARTITION_COLUMNS, "pickup_id", min_share)
    return hh.select(*trips.PARTITION_COLUMNS, F.col("pickup_id").alias("pickup_location"), "trips_est", "share_est")


def payment_mix_by_month(facts: DataFrame) -> DataFrame:
    """Per load month and payment label: trips, revenue, and their shares of
    the month's trips and revenue (trips without a payment code count in the
    month's totals under a NULL label).  The shares' denominators are windows
    over the per-label rows of a month, a handful of rows each."""
    per_code = facts.groupBy(*trips.PARTITION_COLUMNS, "payment_id").agg(
        F.count(F.lit(1)).alias("n"), _revenue().alias("r")
    )
    per_label = per_code.groupBy(
        *trips.PARTITION_COLUMNS, trips.payment_description(F.col("payment_id")).alias("payment_description")
    ).agg(F.sum("n").cast("bigint").alias("trips"), _money(F.sum("r")).alias("revenue"))
    month = Window.partitionBy(*trips.PARTITION_COLUMNS)
    return per_label.select(
        *trips.PARTITION_COLUMNS,
        "payment_description",
        "trips",
        "revenue",
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(month)).alias("revenue_share"),
    )


def zone_pair_duration_outliers(
    facts: DataFrame, quantile: float = 0.99, min_trips: int = 100, accuracy: int = 10_000
) -> DataFrame:
    """Fact trips lasting longer than the approximate ``quantile`` duration of
    their pickup-dropoff zone pair, for pairs with at least ``min_trips`` trips.

    The per-pair thresholds come from ``percentile_approx`` (rank error at
    most ``n / accuracy`` per pair), whose summaries merge across tasks, so a
    pair holding a third of all trips is combined partially like any other.
    The per-pair table is checkpointed to the shared checkpoint folder, which
    fixes its contents and lets its size be counted once before it is
    broadcast to the trips.
    """
    from stowage.operators.joins import broadcast_if_small

    located = facts.where(F.col("pickup_id").isNotNull() & F.col("dropoff_id").isNotNull())
    pairs = (
        located.groupBy("pickup_id", "dropoff_id")
        .agg(
            F.count(F.lit(1)).alias("pair_trips"),
            F.percentile_approx("trip_duration_minutes", quantile, accuracy).alias("pair_threshold_minutes"),
        )
        .where(F.col("pair_trips") >= min_trips)
        .checkpoint(eager=True)
    )
    joined = located.join(broadcast_if_small(pairs), on=["pickup_id", "dropoff_id"])
    return joined.where(F.col("trip_duration_minutes") > F.col("pair_threshold_minutes")).select(
        *trips.PARTITION_COLUMNS,
        F.col("pickup_id").alias("pickup_location"),
        F.col("dropoff_id").alias("dropoff_location"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_duration_minutes",
        "pair_threshold_minutes",
        "pair_trips",
        "trip_distance",
        "total_amount",
    )


# ---------------------------------------------------------------------------
# Raw reports


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per load month: rows, NULL vendors and payments, least distance, greatest amount."""
    return raw.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_vendors"),
        F.count_if(F.col("payment_type").isNull()).alias("null_payments"),
        round_half_up(F.min("trip_distance")).alias("min_distance"),
        round_half_up(F.max("total_amount")).alias("max_amount"),
    )


def raw_month_inventory(raw: DataFrame) -> DataFrame:
    """``year``, ``month``, ``row_count`` of each load month, in order."""
    return (
        raw.groupBy(F.col("source_year").alias("year"), F.col("source_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year", "month")
    )


def inventory_total(inventory: DataFrame) -> DataFrame:
    """One row: the grand total of a month inventory's ``row_count``
    (0 for an empty inventory); sums one row per month."""
    return inventory.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"))


def rejected_trip_reasons(raw: DataFrame) -> DataFrame:
    """Per load month: raw rows, rows failing each cleaning rule, rows rejected."""
    return failure_counts(raw, trips.TRIP_RULES, trips.PARTITION_COLUMNS)


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Per load month: rows, distinct rows, repeated rows and groups of copies.

    Copies are first counted per distinct row; partial aggregation collapses
    copies within each task, so a group of copies holding a third of all rows
    is never gathered row by row.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )


def late_trip_report(raw: DataFrame) -> DataFrame:
    """Per load month: rows whose pickup lies before, at or after the month's end, or is NULL."""
    start = F.make_timestamp_ntz(F.col("source_year"), F.col("source_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(
        F.year(F.add_months(F.make_date("source_year", "source_month", F.lit(1)), 1)),
        F.month(F.add_months(F.make_date("source_year", "source_month", F.lit(1)), 1)),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    p = F.col("tpep_pickup_datetime")
    return raw.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p < start).alias("pickup_before"),
        F.count_if(p >= end).alias("pickup_after"),
        F.count_if(p.isNull()).alias("null_pickup"),
    )


def check_source_year_range(raw: DataFrame) -> DataFrame:
    """One row: load months, months whose year is NULL or outside the range, ``passed``."""
    lo, hi = trips.YEAR_RANGE
    return checks.value_range(raw, "source_year", lo, hi, unit=trips.PARTITION_COLUMNS)


_DIMENSION_CODES = [
    ("dim_vendor", "vendorid"),
    ("dim_payment_type", "payment_type"),
    ("dim_pickup_location", "pulocationid"),
    ("dim_dropoff_location", "dolocationid"),
]


def dimension_codes(raw: DataFrame) -> DataFrame:
    """``(dimension, code)``: distinct non-NULL int codes of all four dimensions in one pass.

    Rows are reduced to the distinct sets of four codes first, so that only
    these, and not every trip, become four rows.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("code")) for name, _ in _DIMENSION_CODES])
    return (
        raw.select(*[to_int_half_even(c).alias(name) for name, c in _DIMENSION_CODES])
        .distinct()
        .select(F.inline(pairs))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def dimension_row_counts(raw: DataFrame) -> DataFrame:
    """Member count of each star dimension: distinct non-NULL codes, 0 where there are none."""
    names = raw.sparkSession.createDataFrame([(name,) for name, _ in _DIMENSION_CODES], "dimension string")
    counts = dimension_codes(raw).groupBy("dimension").agg(F.count(F.lit(1)).alias("members"))
    return names.join(counts, "dimension", "left").select("dimension", F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def approx_distinct_zones_per_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load month, an estimate of distinct non-NULL pickup ids."""
    est = sketches.approx_distinct(
        raw.withColumn("_pickup", to_int_half_even("pulocationid")), trips.PARTITION_COLUMNS, "_pickup", "pickup_zones_est", rsd
    )
    return est.withColumn("pickup_zones_est", F.col("pickup_zones_est").cast("double"))


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.fact_trips(trips.valid_trips(trips.raw_trips(spark, data_dir)))


def revenue_by_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_vendor(_facts(spark, data_dir))


def revenue_by_payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment_type(_facts(spark, data_dir))


def vendor_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_monthly_revenue(_facts(spark, data_dir))


def monthly_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trip_summary(_facts(spark, data_dir))


def trips_by_pickup_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_pickup_zone(_facts(spark, data_dir))


def top_routes_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes_per_month(_facts(spark, data_dir))


def hourly_demand_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand_profile(_facts(spark, data_dir))


def fact_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_quality_report(_facts(spark, data_dir))


def approx_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_quantiles(_facts(spark, data_dir))


def approx_pickup_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_heavy_hitters(_facts(spark, data_dir))


def raw_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_quality_report(trips.raw_trips(spark, data_dir))


def raw_month_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_month_inventory(trips.raw_trips(spark, data_dir))


def rejected_trip_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_trip_reasons(trips.raw_trips(spark, data_dir))


def duplicate_trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_trip_report(trips.raw_trips(spark, data_dir))


def late_trip_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_trip_report(trips.raw_trips(spark, data_dir))


def check_source_year_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_source_year_range(trips.raw_trips(spark, data_dir))


def dimension_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_row_counts(trips.raw_trips(spark, data_dir))


def approx_distinct_zones_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_zones_per_month(trips.raw_trips(spark, data_dir))


def filter_valid_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.valid_trips(trips.raw_trips(spark, data_dir))


def payment_mix_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_by_month(_facts(spark, data_dir))


def zone_pair_duration_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_duration_outliers(_facts(spark, data_dir))
