"""Streams restart from their checkpoint without losing or repeating rows."""

import tempfile

from pyspark.sql import functions as F

from stowage.plans import raw_load, reports, trips, zoned
from stowage.plans.warehouse import Warehouse
from stowage.sinks import append_rows, overwrite_partitions
from stowage.streaming import facts, raw_ingest
from stowage.streaming.facts import BATCH_SCHEMA, start_fact_append, write_fact_batch
from stowage.streaming.quality import read_quality, start_raw_quality
from stowage.streaming.raw_ingest import start_raw_ingest
from stowage.streaming.sources import with_landing
from stowage.streaming.zoned import start_zoned_trips
from tests.builders import DELIVERED_SCHEMA, delivered, month_file, trip
from tests.helpers import normalized


def _land(spark, rows, landing):
    df = delivered(spark, rows).withColumn("landing_file", F.col("delivery_file"))
    df.repartition("landing_file").write.mode("append").partitionBy("landing_file").parquet(landing)


def _waves():
    first = [trip(delivery_file=month_file(2015, m), fare_amount=float(m)) for m in (1, 2, 3) for _ in range(4)]
    first += [trip(delivery_file=month_file(2015, 1), trip_distance=0.0, VendorID=None)]
    second = [trip(delivery_file=month_file(2015, m), fare_amount=float(m), PULocationID=300) for m in (4, 5) for _ in range(3)]
    return first, second


def _schema(spark):
    return spark.createDataFrame([], DELIVERED_SCHEMA).schema


def test_stream_ingest_restarts_and_redelivery_replaces(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh, landing = Warehouse(work + "/wh"), work + "/landing"
    first, second = _waves()
    resend = [trip(delivery_file=month_file(2015, 2), fare_amount=99.0)] * 2
    for wave in (first, second, resend):
        _land(spark, wave, landing)
        start_raw_ingest(spark, landing, _schema(spark), wh, work + "/ck", files_per_batch=2).awaitTermination()
    # Running again with nothing new changes nothing.
    start_raw_ingest(spark, landing, _schema(spark), wh, work + "/ck").awaitTermination()
    got = normalized(spark.read.parquet(wh.raw_trips).select(*trips.RAW_COLUMNS).collect())
    batch = Warehouse(work + "/batch")
    raw_load.load_raw_months(spark, batch, trips.conform_raw(trips.delivered_trips(delivered(spark, first + second), delivered(spark, resend))))
    assert got == normalized(spark.read.parquet(batch.raw_trips).select(*trips.RAW_COLUMNS).collect())


def test_stream_quality_counts_each_row_once(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    landing, target = work + "/landing", work + "/q"
    first, second = _waves()
    extra = [trip(delivery_file=month_file(2015, 1), total_amount=400.0)]
    for wave in (first, second, extra):
        _land(spark, wave, landing)
        start_raw_quality(spark, landing, _schema(spark), target, work + "/ck", files_per_batch=1).awaitTermination()
    got = normalized(read_quality(spark, target).collect())
    expected = reports.raw_quality_report(trips.conform_raw(delivered(spark, first + second + extra)))
    assert got == normalized(expected.select(*read_quality(spark, target).columns).collect())


def test_stream_zoned_appends_once(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    landing, target = work + "/landing", work + "/zoned"
    zones = spark.createDataFrame([(100, "B", "Z100", "S"), (200, "B", "Z200", "S"), (200, "B", "Z200b", "S")], "location_id int, borough string, zone_name string, service_zone string")
    first, second = _waves()
    for wave in (first, second):
        _land(spark, wave, landing)
        start_zoned_trips(spark, landing, _schema(spark), zones, target, work + "/ck", files_per_batch=2).awaitTermination()
    got = spark.read.parquet(target)
    # Location 200 is listed twice, so every matched trip appears twice; pickup 300 has no zone.
    assert got.count() == 2 * len(first)
    batch = zoned.zoned_trips(zoned.stage_trips(trips.delivered_trips(delivered(spark, first + second), delivered(spark, [])).toDF(*[c.lower() for c in delivered(spark, []).columns])), zones)
    assert normalized(got.collect()) == normalized(batch.collect())


def test_stream_fact_keys_unique_across_restarts(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh, landing = Warehouse(work + "/wh"), work + "/landing"
    first, second = _waves()
    for wave in (first, second):
        _land(spark, wave, landing)
        start_fact_append(spark, landing, _schema(spark), wh, work + "/ck", files_per_batch=2).awaitTermination()
    fact = spark.read.parquet(wh.fact)
    valid = trips.valid_trips(trips.conform_raw(delivered(spark, first + second))).count()
    assert fact.count() == valid
    keys = [r[0] for r in fact.select("trip_key").collect()]
    assert len(set(keys)) == len(keys)
    assert fact.where(F.col("pickup_key").isNull()).count() == 0


def test_redelivery_in_the_same_batch_wins(spark, scratch_dir):
    import time

    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh, landing = Warehouse(work + "/wh"), work + "/landing"
    _land(spark, [trip(delivery_file=month_file(2015, 2), fare_amount=1.0)] * 3, landing)
    time.sleep(1.1)  # the re-delivery lands later
    _land(spark, [trip(delivery_file=month_file(2015, 2), fare_amount=2.0)] * 4, landing)
    start_raw_ingest(spark, landing, _schema(spark), wh, work + "/ck").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(wh.raw_trips).select("fare_amount").collect()) == [2.0] * 4


def test_stream_ingest_names_months_from_plain_files(spark, scratch_dir):
    import pyarrow.parquet as pq

    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh, landing = Warehouse(work + "/wh"), work + "/landing"
    import os

    os.makedirs(landing)
    for m, n in ((1, 3), (2, 2)):
        rows = delivered(spark, [trip(delivery_file="x")] * n).drop("delivery_file")
        pq.write_table(rows.toArrow(), f"{landing}/{month_file(2015, m)}")
    schema = delivered(spark, []).drop("delivery_file").schema
    start_raw_ingest(spark, landing, schema, wh, work + "/ck").awaitTermination()
    counts = {(r[0], r[1]): r[2] for r in spark.read.parquet(wh.raw_trips).groupBy("source_year", "source_month").count().collect()}
    assert counts == {(2015, 1): 3, (2015, 2): 2}


def test_delivery_in_several_files_is_kept_whole(spark, scratch_dir):
    for per_batch in (1, None):
        work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
        wh, landing = Warehouse(work + "/wh"), work + "/landing"
        rows = [trip(delivery_file=month_file(2015, 2), fare_amount=float(i)) for i in range(1, 41)]
        delivered(spark, rows).repartition(4).write.parquet(landing)
        start_raw_ingest(spark, landing, _schema(spark), wh, work + "/ck", files_per_batch=per_batch).awaitTermination()
        assert sorted(r[0] for r in spark.read.parquet(wh.raw_trips).select("fare_amount").collect()) == [float(i) for i in range(1, 41)]


def test_month_that_landed_as_many_files_is_written_once(spark, scratch_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh, landing = Warehouse(work + "/wh"), work + "/landing"
    written = []

    def write(df, path, columns):
        written.append(path)
        overwrite_partitions(df, path, columns)

    monkeypatch.setattr(raw_ingest, "overwrite_partitions", write)
    for fares in (range(1, 41), range(50, 90)):
        delivered(spark, [trip(fare_amount=float(i)) for i in fares]).repartition(4).write.mode("append").parquet(landing)
        start_raw_ingest(spark, landing, _schema(spark), wh, work + "/ck", files_per_batch=1).awaitTermination()
        assert sorted(r[0] for r in spark.read.parquet(wh.raw_trips).select("fare_amount").collect()) == [float(i) for i in fares]
    assert written == [wh.raw_trips] * 2


def test_half_written_fact_batch_is_completed(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    whole, half = Warehouse(work + "/whole"), Warehouse(work + "/half")
    delivered(spark, [trip(fare_amount=float(i)) for i in range(1, 11)]).coalesce(1).write.parquet(work + "/landed")
    batch = with_landing(spark.read.parquet(work + "/landed"), _schema(spark), "delivery_file")
    write_fact_batch(spark, batch, 0, whole, "a")
    # As if the job had stopped while its files were moved into place.
    spark.read.parquet(whole.fact).where("trip_key <= 5").write.partitionBy(*trips.PARTITION_COLUMNS).parquet(half.fact)
    spark.createDataFrame([(0, 0, "a", "started")], BATCH_SCHEMA).write.partitionBy("stream", "state").parquet(half.fact_batches)
    for _ in range(2):
        write_fact_batch(spark, batch, 0, half, "a")
        assert sorted(r[0] for r in spark.read.parquet(half.fact).select("trip_key").collect()) == list(range(1, 11))


def test_fact_batch_is_read_again_and_not_held(spark, scratch_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh = Warehouse(work + "/wh")
    delivered(spark, [trip()] * 3).write.parquet(work + "/landed")
    batch = with_landing(spark.read.parquet(work + "/landed"), _schema(spark), "delivery_file")
    held = []

    def append(df, path, columns):
        held.append(batch.is_cached)
        append_rows(df, path, columns)

    monkeypatch.setattr(facts, "append_rows", append)
    write_fact_batch(spark, batch, 0, wh, "a")
    assert held == [False] and spark.read.parquet(wh.fact).count() == 3


def test_new_checkpoint_appends_to_an_existing_fact(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="st-", dir=scratch_dir)
    wh = Warehouse(work + "/wh")
    for name, n in (("a", 5), ("b", 7)):
        _land(spark, [trip()] * n, f"{work}/{name}")
        start_fact_append(spark, f"{work}/{name}", _schema(spark), wh, f"{work}/ck-{name}").awaitTermination()
    keys = [r[0] for r in spark.read.parquet(wh.fact).select("trip_key").collect()]
    assert len(keys) == len(set(keys)) == 12
