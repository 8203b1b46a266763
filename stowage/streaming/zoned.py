"""Zoned trips produced continuously from streamed trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage.operators.conform import nans_to_nulls, normalize_names
from stowage.plans import trips, zoned
from stowage.streaming.sources import landed_trips


def start_zoned_trips(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    zones: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage streamed rows and join both ends to the static zone lookup,
    appending to the Parquet table ``target``.

    The file sink commits each micro-batch through its own log, so a restart
    emits no row twice.  The zone lookup is broadcast after its size check.
    """
    rows = landed_trips(spark, landing_dir, schema, files_per_batch).select(*trips.SOURCE_COLUMNS, trips.FILE_COLUMN)
    staged = zoned.stage_trips(normalize_names(nans_to_nulls(rows)))
    joined = zoned.zoned_trips(staged, zones)
    writer = joined.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
