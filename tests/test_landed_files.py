"""Damaged monthly files are skipped with their reason; all others load whole."""

import os
import tempfile

from pyspark.sql import functions as F

from stowage.plans import landing, trips
from stowage.plans.landed_files import FILE_TEMPLATE, load_landing
from stowage.plans.warehouse import Warehouse, read_raw
from tests.builders import delivered, month_file, trip


def _write(spark, rows, folder, month, name=None, **changes):
    df = delivered(spark, rows).drop("delivery_file").withColumns(changes)
    path = f"{folder}/{name or month_file(2015, month)}"
    df.coalesce(1).write.option("compression", "none").mode("overwrite").parquet(path)
    return path


def _report(df):
    return {r["source_month"]: (r["status"], r["rows_loaded"]) for r in df.collect()}


def test_each_file_is_judged_alone(spark, scratch_dir):
    work = tempfile.mkdtemp(prefix="landed-", dir=scratch_dir)
    folder, wh = work + "/landing", Warehouse(work + "/wh")
    rows = [trip(fare_amount=float(i), VendorID=None if i % 7 == 0 else 1) for i in range(1, 400)]
    for month in (1, 2, 4, 5, 6, 7, 8, 9, 10):
        _write(spark, rows[:month], folder, month)
    # Made up for the test: damaged pages behind a sound footer.
    path = _write(spark, rows, folder, 4)
    part = next(f"{path}/{n}" for n in os.listdir(path) if n.startswith("part-"))
    with open(part, "r+b") as f:
        f.seek(40)
        f.write(b"\xff" * 2000)
    os.remove(f"{path}/.{os.path.basename(part)}.crc")
    with open(f"{folder}/{month_file(2015, 3)}", "wb") as f:
        f.write(b"made up: no table")
    _write(spark, rows[:5], folder, 5, trip_distance=F.lit("n/a"))
    _write(spark, rows[:6], folder, 6, trip_distance=F.lit("2.5"), passenger_count=F.lit("NaN"), VendorID=F.lit(float("nan")))
    _write(spark, rows[:7], folder, 7, VendorID=F.lit(10**9))
    delivered(spark, rows[:8]).drop("total_amount").write.mode("overwrite").parquet(f"{folder}/{month_file(2015, 8)}")
    _write(spark, [], folder, 9)
    _write(spark, rows[:3], folder, 11, name="green_2015-11.parquet")
    expected = {
        1: ("loaded", 1), 2: ("loaded", 2), 3: ("unreadable", 0), 4: ("unreadable", 0), 5: ("bad value", 0), 6: ("loaded", 6),
        7: ("bad value", 0), 8: ("missing column", 0), 9: ("loaded", 0), 10: ("loaded", 10), 11: ("missing", 0), 12: ("missing", 0),
    }
    assert _report(load_landing(spark, wh, folder, 2015, 2016)) == expected

    # A repaired file loads on the next run; the other months' files stay as they are.
    def files():
        return {f for f in read_raw(spark, wh).inputFiles() if "source_month=4" not in f}

    before = files()
    _write(spark, rows, folder, 4)
    assert _report(load_landing(spark, wh, folder, 2015, 2016)) == expected | {4: ("loaded", len(rows))}
    assert files() == before


def test_only_trip_files_name_a_month(spark):
    landed = delivered(spark, [trip(delivery_file="green_2015-01.csv"), trip(delivery_file=month_file(2015, 2))])
    months = {(r["year"], r["month"]) for r in landing.delivered_months(landed).collect()}
    assert months == {(None, None), (2015, 2)}
    assert trips.conform_raw(landed).where("source_year IS NULL").count() == 1
    assert FILE_TEMPLATE.format(year=2015, month=2) == month_file(2015, 2)
