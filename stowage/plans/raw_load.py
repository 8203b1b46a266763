"""Loading delivered months into the raw table, safely re-runnable.

Per load month the stored and incoming row counts decide the action:
``fresh`` when nothing is stored, ``skip`` when at least as many rows are
stored as arrive, otherwise ``resume``.  A month that is loaded (fresh or
resumed) is rewritten whole from the incoming rows with a dynamic partition
overwrite, so an interrupted load is completed exactly, a rerun on unchanged
input writes nothing, and months not in the input are untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.plans import reports, trips
from stowage.plans.warehouse import Warehouse, new_warehouse, read_raw
from stowage.sinks import materialize, overwrite_partitions
from stowage.sources.files import table_exists
from stowage.sources.spine import month_spine, skipped_months

Month = tuple[int, int]


def month_filter(months: list[Month], year_col: str = "source_year", month_col: str = "source_month") -> Column:
    """Predicate selecting the given load months; on partition columns it
    prunes whole partitions at planning time.  A month given as
    ``(None, None)`` selects rows whose load month could not be parsed."""
    known = [y * 100 + m for y, m in months if y is not None and m is not None]
    cond = (F.col(year_col) * 100 + F.col(month_col)).isin(known) if known else F.lit(False)
    if any(y is None or m is None for y, m in months):
        cond = cond | F.col(year_col).isNull() | F.col(month_col).isNull()
    return cond


def month_order(month: Month) -> tuple:
    """Sort key for load months; an unparsed (NULL) month sorts first."""
    y, m = month
    return (y is not None, y or 0, m is not None, m or 0)


def month_counts(df: DataFrame) -> DataFrame:
    """``(source_year, source_month, n)`` per load month."""
    return df.groupBy(*trips.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def stored_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows per load month of the raw table (empty when it does not exist).

    Only partition values and row counts are read, from file metadata."""
    if table_exists(spark, wh.raw_trips):
        return month_counts(read_raw(spark, wh))
    return spark.createDataFrame([], "source_year int, source_month int, n bigint")


def resume_plan(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per incoming month: stored and incoming rows, the action and
    the month's row count after the load.  Both inputs hold one row per month."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in trips.PARTITION_COLUMNS], F.col("n").alias("stored_rows"))
    i = incoming.select(*trips.PARTITION_COLUMNS, F.col("n").alias("incoming_rows"))
    # NULL-safe, so an unparsed (NULL) load month meets its stored counterpart.
    same = None
    for c in trips.PARTITION_COLUMNS:
        cond = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        same = cond if same is None else same & cond
    joined = i.join(s, on=same, how="left").withColumn(
        "stored_rows", F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    )
    action = (
        F.when(F.col("stored_rows") == 0, F.lit("fresh"))
        .when(F.col("stored_rows") >= F.col("incoming_rows"), F.lit("skip"))
        .otherwise(F.lit("resume"))
    )
    return joined.select(
        *trips.PARTITION_COLUMNS,
        "stored_rows",
        F.col("incoming_rows").cast("bigint"),
        action.alias("action"),
        F.when(action == "skip", F.col("stored_rows")).otherwise(F.col("incoming_rows")).cast("bigint").alias("rows_after"),
    )


@dataclass
class RawLoad:
    plan: list  # rows of ``resume_plan``
    written: list[Month]
    quality: DataFrame


def load_raw_months(spark: SparkSession, wh: Warehouse, incoming: DataFrame) -> RawLoad:
    """Load raw-shaped ``incoming`` rows month by month per the resume rule.

    Only the per-month counts (one row per month) reach the driver.  All
    months to write go out in one partitioned write.  Into an empty raw table
    every month is fresh, so the rows are written without counting them
    first; the plan is then read from the written partitions' metadata.
    """
    if not table_exists(spark, wh.raw_trips):
        overwrite_partitions(incoming, wh.raw_trips, trips.PARTITION_COLUMNS)
        empty = spark.createDataFrame([], "source_year int, source_month int, n bigint")
        plan = resume_plan(empty, month_counts(read_raw(spark, wh))).collect()
        written = [(r["source_year"], r["source_month"]) for r in plan]
    else:
        plan = resume_plan(stored_counts(spark, wh), month_counts(incoming)).collect()
        written = [(r["source_year"], r["source_month"]) for r in plan if r["action"] != "skip"]
        if written:
            overwrite_partitions(incoming.where(month_filter(written)), wh.raw_trips, trips.PARTITION_COLUMNS)
    plan = sorted(plan, key=lambda r: month_order((r[0], r[1])))
    written = sorted(written, key=month_order)
    loaded = [(r["source_year"], r["source_month"]) for r in plan]
    quality = reports.raw_quality_report(read_raw(spark, wh).where(month_filter(loaded))) if plan else None
    return RawLoad(plan=plan, written=written, quality=quality)


@dataclass
class Ingest:
    load: RawLoad
    skipped: DataFrame


def named_in_years(landed: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Rows whose file name holds a year of ``[start_year, end_year)`` before a dash.

    Wider than the parsed year, but a filter that the Parquet scan takes, so
    files and row groups of other years are skipped unread.
    """
    name = F.col(trips.FILE_COLUMN)
    return landed.where(reduce(or_, [name.contains(f"{y:04d}-") for y in range(start_year, end_year)], F.lit(False)))


def ingest_raw(
    spark: SparkSession,
    wh: Warehouse,
    first: DataFrame,
    later: DataFrame | None = None,
    start_year: int = trips.SPINE_START_YEAR,
    end_year: int = trips.SPINE_END_YEAR,
) -> Ingest:
    """Land the latest delivery of every month of ``[start_year, end_year)``.

    Spine months with no delivered file are reported as skipped; the others
    load.  Rows outside the spine's months are not loaded by this run.
    """
    delivered = named_in_years(first, start_year, end_year)
    if later is not None:
        delivered = trips.delivered_trips(delivered, named_in_years(later, start_year, end_year))
    raw = trips.conform_raw(delivered)
    spine = month_spine(spark, start_year, end_year)
    in_spine = raw.where((F.col("source_year") >= start_year) & (F.col("source_year") < end_year))
    load = load_raw_months(spark, wh, in_spine)
    # The plan names every month that has rows, so the deliveries are not read again for the gaps.
    landed = spark.createDataFrame([(r["source_year"], r["source_month"]) for r in load.plan], "year int, month int")
    return Ingest(load=load, skipped=skipped_months(spine, landed))


def store_ingest_reports(done: Ingest, wh: Warehouse) -> Ingest:
    """Store the month quality and skipped month reports of an ingest; returns it with the stored ones."""
    if done.load.quality is not None:
        done.load.quality = materialize(done.load.quality, "raw_quality", "gold", path=wh.report("raw_quality"))
    done.skipped = materialize(done.skipped, "skipped_months", "gold", path=wh.report("skipped_months"))
    return done


def load_deliveries(spark: SparkSession, wh: Warehouse, first: DataFrame, later: DataFrame | None = None) -> RawLoad:
    """Land the latest delivery of every month, whatever its year."""
    delivered = trips.delivered_trips(first, later) if later is not None else first
    return load_raw_months(spark, wh, trips.conform_raw(delivered))


def reload_revised(spark: SparkSession, wh: Warehouse, resent: DataFrame) -> RawLoad:
    """Apply complete re-deliveries to a loaded raw table, month by month."""
    return load_raw_months(spark, wh, trips.conform_raw(resent))


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def ingest_raw_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "ingest")
    store_ingest_reports(ingest_raw(spark, wh, trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir)), wh)
    return read_raw(spark, wh).select(*trips.RAW_COLUMNS)


def resume_month_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan of loading the re-deliveries onto a raw table loaded from the first deliveries."""
    wh = new_warehouse(spark, "resume-plan")
    load_raw_months(spark, wh, trips.conform_raw(trips.first_deliveries(spark, data_dir)))
    incoming = month_counts(trips.conform_raw(trips.re_deliveries(spark, data_dir)))
    return resume_plan(stored_counts(spark, wh), incoming)


def reload_revised_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "reload")
    load_raw_months(spark, wh, trips.conform_raw(trips.first_deliveries(spark, data_dir)))
    done = reload_revised(spark, wh, trips.re_deliveries(spark, data_dir))
    months = [(r["source_year"], r["source_month"]) for r in done.plan]
    return read_raw(spark, wh).where(month_filter(months)).select(*trips.RAW_COLUMNS)
