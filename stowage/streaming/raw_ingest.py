"""Checkpointed raw ingest of landing monthly files."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage.plans import trips
from stowage.plans.warehouse import Warehouse
from stowage.sinks import append_rows, overwrite_partitions
from stowage.sources.files import table_exists
from stowage.streaming.sources import landed_so_far, landed_trips, latest_delivery_rows

# Landed files whose months the stream has stored with them.
FILE_SCHEMA = f"{trips.FILE_COLUMN} string, _file string, _landed timestamp, stream string"
FILE_KEY = [trips.FILE_COLUMN, "_file", "_landed"]


def write_raw_batch(batch: DataFrame, landing_dir: str, schema: StructType, wh: Warehouse, stream: str) -> None:
    """Replace the raw months that ``batch`` has files of by their latest delivery.

    A delivery may land as several files, spread over micro-batches, so the
    months are read from the landing folder, where landed files must stay.
    Each write takes all that has landed of its months and then records those
    files, so a later batch that brings only recorded files writes nothing:
    a month is written once however many files it landed as.  A batch replayed
    before its files were recorded writes the same months again and repeats
    no row.  ``stream`` tells the files of different streams apart.
    """
    spark = batch.sparkSession
    files = batch.select(*FILE_KEY).distinct()
    if table_exists(spark, wh.raw_files):
        stored = spark.read.schema(FILE_SCHEMA).parquet(wh.raw_files).where(F.col("stream") == stream)
        files = files.join(stored, FILE_KEY, "left_anti")
    names = [r[0] for r in files.select(trips.FILE_COLUMN).distinct().collect()]
    if names:
        # Both reads below see the files that this table listed when it was opened.
        landed = landed_so_far(spark, landing_dir, schema, names, trips.FILE_COLUMN)
        rows = latest_delivery_rows(landed, trips.FILE_COLUMN)
        overwrite_partitions(trips.conform_raw(rows), wh.raw_trips, trips.PARTITION_COLUMNS)
        append_rows(landed.select(*FILE_KEY).distinct().withColumn("stream", F.lit(stream)).coalesce(1), wh.raw_files)


def start_raw_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting ``landing_dir`` into the raw table; progress in ``checkpoint``.

    The query's id, which lasts as long as its checkpoint, names the stream.
    """
    query_id: Future[str] = Future()
    stream = landed_trips(spark, landing_dir, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, _id: write_raw_batch(df, landing_dir, schema, wh, query_id.result())
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query_id.set_result(str(query.id))
    return query
