"""Per-month raw quality figures kept current as trip files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage.functions import round_half_up
from stowage.plans import trips
from stowage.sinks import overwrite_partitions
from stowage.streaming.sources import landed_trips


def running_quality(rows: DataFrame) -> DataFrame:
    """Streaming aggregate per load month; the state is one row per month."""
    raw = trips.conform_raw(rows)
    return raw.groupBy(*trips.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("null_vendors"),
        F.count_if(F.col("payment_type").isNull()).alias("null_payments"),
        F.min("trip_distance").alias("min_distance"),
        F.max("total_amount").alias("max_amount"),
    )


def _write_updates(updated: DataFrame, target: str) -> None:
    # Rounding is monotonic, so rounding the running extremes equals the
    # extremes of the rounded values.
    out = updated.select(
        "total_rows",
        "null_vendors",
        "null_payments",
        round_half_up(F.col("min_distance")).alias("min_distance"),
        round_half_up(F.col("max_amount")).alias("max_amount"),
        *trips.PARTITION_COLUMNS,
    )
    overwrite_partitions(out, target, trips.PARTITION_COLUMNS)


def start_raw_quality(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``target`` (partitioned by month) holding each month's current figures.

    In update mode each micro-batch emits only the months whose figures
    changed; those month partitions are replaced.  Counts live in the
    checkpointed state, so a restart counts no row twice.
    """
    agg = running_quality(landed_trips(spark, landing_dir, schema, files_per_batch))
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: _write_updates(df, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quality(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        *trips.PARTITION_COLUMNS, "total_rows", "null_vendors", "null_payments", "min_distance", "max_amount"
    )
