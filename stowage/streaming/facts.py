"""Fact rows appended as raw trip rows stream in."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage.plans import star, trips
from stowage.plans.warehouse import Warehouse, read_fact
from stowage.sinks import append_rows, overwrite_partitions
from stowage.sources.files import table_exists
from stowage.streaming.sources import landed_trips

# The last started and the last finished micro-batch of every stream.
BATCH_SCHEMA = "batch_id bigint, start_key bigint, stream string, state string"


def _last(spark: SparkSession, wh: Warehouse, stream: str) -> dict[str, tuple[int, int]]:
    """``(batch_id, start_key)`` of the stream's last ``started`` and ``finished`` batch."""
    if not table_exists(spark, wh.fact_batches):
        return {}
    rows = spark.read.schema(BATCH_SCHEMA).parquet(wh.fact_batches).where(F.col("stream") == stream)
    return {r["state"]: (r["batch_id"], r["start_key"]) for r in rows.collect()}


def _record(spark: SparkSession, wh: Warehouse, stream: str, batch_id: int, start_key: int, state: str) -> None:
    row = spark.createDataFrame([(batch_id, start_key, stream, state)], BATCH_SCHEMA)
    overwrite_partitions(row.coalesce(1), wh.fact_batches, ["stream", "state"])


def write_fact_batch(spark: SparkSession, batch: DataFrame, batch_id: int, wh: Warehouse, stream: str) -> None:
    """Add the batch's new codes to the dimensions, then append its valid trips.

    A batch's first key is recorded before its rows are appended, and the
    batch as finished after that.  A finished batch is skipped.  One that
    started but did not finish gets the same keys again (first key plus each
    row's place in its landed file), and only keys the fact lacks are appended.
    ``stream`` tells the batches of different streams apart.  One load at a
    time may append to the fact.
    """
    last = _last(spark, wh, stream)
    if "finished" in last and last["finished"][0] >= batch_id:
        return
    begun = last.get("started")
    replay = begun is not None and begun[0] == batch_id
    if replay:
        start = begun[1]
    else:
        start = begun[1] if begun else 0
        if table_exists(spark, wh.fact):
            # Parquet statistics skip all files with older keys.
            top = read_fact(spark, wh).where(F.col("trip_key") > start).agg(F.max("trip_key")).first()[0]
            start = top if top is not None else start
        _record(spark, wh, stream, batch_id, start, "started")
    # Reading the batch's files again costs less than holding their rows.
    raw = trips.conform_raw(batch, carry=["_file", "_row"])
    update = star.update_dimensions(spark, wh, raw)
    facts = star.keyed_facts(spark, wh, raw, start, update.sizes)
    if replay and table_exists(spark, wh.fact):
        stored = read_fact(spark, wh).where(F.col("trip_key") > start).select("trip_key")
        facts = facts.join(stored, "trip_key", "left_anti").select(*trips.FACT_COLUMNS)
    append_rows(facts, wh.fact, trips.PARTITION_COLUMNS)
    _record(spark, wh, stream, batch_id, start, "finished")


def start_fact_append(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending fact rows for trips landing under ``landing_dir``.

    The query's id, which lasts as long as its checkpoint, names the stream.
    """
    query_id: Future[str] = Future()
    stream = landed_trips(spark, landing_dir, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: write_fact_batch(df.sparkSession, df, bid, wh, query_id.result())
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query_id.set_result(str(query.id))
    return query
