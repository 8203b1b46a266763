"""Trips and revenue per pickup zone and hour, kept current while trips stream in.

Each micro-batch stores its own totals in a folder named by its number, so a
repeated batch replaces itself.  Every ``MERGE_EVERY`` batches the totals so far
are summed into one table, and a log row names the last batch it covers.  A
reader adds the batches after that one.  Late trips need no special care, and
no state grows with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage.plans import trips
from stowage.sinks import replace_table
from stowage.sources.files import table_exists
from stowage.streaming.sources import landed_trips

MERGE_EVERY = 50
DEMAND_SCHEMA = "pickup_location int, hour_start timestamp_ntz, trips bigint, revenue decimal(18,2)"


def zone_hours(facts: DataFrame) -> DataFrame:
    """Trips and revenue of fact-shaped rows per pickup zone and clock hour."""
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    known = facts.where(F.col("pickup_id").isNotNull())
    return known.groupBy(F.col("pickup_id").alias("pickup_location"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue")
    )


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pickup_location", "hour_start").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )


def _merged_to(spark: SparkSession, target: str) -> int:
    """The last batch that the merged totals cover; -1 before the first merge."""
    if not table_exists(spark, f"{target}/merges"):
        return -1
    return spark.read.schema("batch bigint").parquet(f"{target}/merges").agg(F.max("batch")).first()[0]


def read_demand(spark: SparkSession, target: str) -> DataFrame:
    """The totals of all batches stored so far; also while the stream runs."""
    merged = _merged_to(spark, target)
    if not table_exists(spark, f"{target}/batches"):
        return spark.createDataFrame([], DEMAND_SCHEMA)
    parts = spark.read.schema(f"{DEMAND_SCHEMA}, batch bigint").parquet(f"{target}/batches").where(F.col("batch") > merged).drop("batch")
    if merged >= 0:
        parts = parts.unionByName(spark.read.schema(DEMAND_SCHEMA).parquet(f"{target}/totals/{merged}"))
    return _added(parts)


def write_demand_batch(batch: DataFrame, batch_id: int, target: str, merge_every: int = MERGE_EVERY) -> None:
    """Store the totals of one micro-batch; repeating a batch changes nothing."""
    spark = batch.sparkSession
    merged = _merged_to(spark, target)
    if batch_id <= merged:
        return
    facts = trips.fact_trips(trips.valid_trips(trips.conform_raw(batch)))
    replace_table(zone_hours(facts), f"{target}/batches/batch={batch_id}")
    if batch_id - merged >= merge_every:
        replace_table(read_demand(spark, target), f"{target}/totals/{batch_id}")
        spark.createDataFrame([(batch_id,)], "batch bigint").coalesce(1).write.mode("append").parquet(f"{target}/merges")


def start_zone_demand(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep the demand table ``target`` current with the trips landing under ``landing_dir``.

    ``target`` belongs to one checkpoint: its batch numbers start at 0.
    """
    stream = landed_trips(spark, landing_dir, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, n: write_demand_batch(df, n, target, merge_every)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
