"""Raw loads: resume rules, reruns, partial months, re-deliveries, gaps."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stowage.plans import raw_load, trips
from stowage.plans.warehouse import Warehouse
from tests.builders import delivered, month_file, trip


def _wh(scratch_dir):
    return Warehouse(tempfile.mkdtemp(prefix="wh-", dir=scratch_dir))


def _files(path):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return sorted((p, os.path.getmtime(p)) for p in out)


def test_resume_plan_example(spark):
    stored = spark.createDataFrame([(2015, 2, 4), (2015, 3, 10), (2015, 4, 12)], "source_year int, source_month int, n bigint")
    incoming = spark.createDataFrame([(2015, m, 10) for m in (1, 2, 3, 4)], "source_year int, source_month int, n bigint")
    rows = raw_load.resume_plan(stored, incoming).orderBy("source_month").collect()
    assert [(r["action"], r["rows_after"]) for r in rows] == [("fresh", 10), ("resume", 10), ("skip", 10), ("skip", 12)]


def test_rerun_writes_nothing_and_partial_month_is_completed(spark, scratch_dir):
    wh = _wh(scratch_dir)
    jan = [trip(delivery_file=month_file(2015, 1), fare_amount=float(i)) for i in range(10)]
    feb = [trip(delivery_file=month_file(2015, 2), fare_amount=float(i)) for i in range(6)]
    # A partly loaded January: 4 of its 10 rows are stored.
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, jan[:4])))
    load = raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, jan + feb)))
    assert [r["action"] for r in load.plan] == ["resume", "fresh"]
    stored = spark.read.parquet(wh.raw_trips)
    assert stored.count() == 16
    assert sorted(r[0] for r in stored.where("source_month = 1").select("fare_amount").collect()) == [float(i) for i in range(10)]
    before = _files(wh.raw_trips)
    again = raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, jan + feb)))
    assert again.written == [] and _files(wh.raw_trips) == before


def test_new_month_leaves_old_months_alone(spark, scratch_dir):
    wh = _wh(scratch_dir)
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, [trip(delivery_file=month_file(2015, 1))] * 3)))
    jan_files = [f for f in _files(wh.raw_trips) if "source_month=1/" in f[0]]
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, [trip(delivery_file=month_file(2015, 2))] * 2)))
    assert [f for f in _files(wh.raw_trips) if "source_month=1/" in f[0]] == jan_files
    assert spark.read.parquet(wh.raw_trips).count() == 5


def test_ingest_reports_missing_month_and_loads_others(spark, scratch_dir):
    wh = _wh(scratch_dir)
    rows = [trip(delivery_file=month_file(2015, m), VendorID=None if m == 3 else 1) for m in range(1, 13) if m != 8]
    done = raw_load.ingest_raw(spark, wh, delivered(spark, rows), None, 2015, 2016)
    assert [tuple(r) for r in done.skipped.collect()] == [("2015-08", 2015, 8, "missing")]
    stored = spark.read.parquet(wh.raw_trips)
    assert stored.count() == 11
    assert stored.where(F.col("vendorid").isNull()).count() == 1
    assert dict(stored.dtypes)["vendorid"] == "smallint"
    quality = {(r["source_year"], r["source_month"]): r["null_vendors"] for r in done.load.quality.collect()}
    assert quality[(2015, 3)] == 1 and len(quality) == 11


def test_redelivery_with_more_rows_replaces_month(spark, scratch_dir):
    wh = _wh(scratch_dir)
    raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, [trip(delivery_file=month_file(2015, 6), tip_amount=1.0)] * 3)))
    resent = delivered(spark, [trip(delivery_file=month_file(2015, 6), tip_amount=2.0)] * 4)
    raw_load.reload_revised(spark, wh, resent)
    assert sorted(r[0] for r in spark.read.parquet(wh.raw_trips).select("tip_amount").collect()) == [2.0] * 4


def test_clustered_partition_write_keeps_rows(spark, scratch_dir):
    from stowage.sinks import overwrite_partitions

    path = tempfile.mkdtemp(prefix="cl-", dir=scratch_dir) + "/t"
    rows = [trip(delivery_file=month_file(2015, 1 + i % 3), fare_amount=float(i)) for i in range(60)]
    raw = trips.conform_raw(delivered(spark, rows)).repartition(4)
    overwrite_partitions(raw, path, trips.PARTITION_COLUMNS, cluster_tasks=3)
    back = spark.read.parquet(path)
    assert sorted(r[0] for r in back.select("fare_amount").collect()) == [float(i) for i in range(60)]
    assert len(_files(path)) <= 3 + 2


def test_unparsed_file_name_loads_and_blocks_the_star(spark, scratch_dir):
    from stowage.plans import star

    wh = _wh(scratch_dir)
    rows = [trip(delivery_file=month_file(2015, 1)), trip(delivery_file="trips_latest.parquet")]
    first = raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, rows)))
    assert [(r["source_year"], r["source_month"]) for r in first.plan] == [(None, None), (2015, 1)]
    again = raw_load.load_raw_months(spark, wh, trips.conform_raw(delivered(spark, rows + [trip(delivery_file="trips_latest.parquet")])))
    assert again.written == [(None, None)]
    assert [r["action"] for r in again.plan] == ["resume", "skip"]
    stored = spark.read.parquet(wh.raw_trips)
    assert stored.count() == 3 and stored.where(F.col("source_year").isNull()).count() == 2
    with pytest.raises(star.StarBuildRefused):
        star.build_star(spark, wh)


def test_partitioned_writes_gather_each_partition(spark, scratch_dir):
    import os
    import tempfile

    from stowage.sinks import append_rows, overwrite_partitions, replace_partitioned

    rows = spark.range(0, 600, 1, 6).selectExpr("id", "id % 3 AS part")
    for write in (append_rows, overwrite_partitions, replace_partitioned):
        path = tempfile.mkdtemp(prefix="gather-", dir=scratch_dir) + "/table"
        write(rows, path, ["part"])
        files = [f for part in range(3) for f in os.listdir(f"{path}/part={part}") if f.endswith(".parquet")]
        assert len(files) == 3
        assert spark.read.parquet(path).count() == 600
