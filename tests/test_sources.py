"""Deliveries: type drift, superseded files, month spines, positional slices."""

import os


from stowage.sources import monthly
from stowage.plans.landing import preview, slice_rows
from stowage.sources import latest_deliveries, month_spine, skipped_months, union_drifting
from tests.builders import COLUMNS, delivered, month_file, trip


def test_union_widens_drifting_types(spark):
    a = spark.createDataFrame([(1, 2.5)], "x bigint, y double")
    b = spark.createDataFrame([(3, 4, 9.0)], "x int, y bigint, z double")
    out = union_drifting([a, b])
    assert out.dtypes == [("x", "bigint"), ("y", "double"), ("z", "double")]
    assert [tuple(r) for r in out.collect()] == [(1, 2.5, None), (3, 4.0, 9.0)]


def test_redelivered_file_supersedes(spark):
    first = delivered(spark, [trip(delivery_file=month_file(2015, 1)), trip(delivery_file=month_file(2015, 2), fare_amount=1.0)])
    later = delivered(spark, [trip(delivery_file=month_file(2015, 2), fare_amount=2.0)] * 2)
    rows = latest_deliveries(first, later).select("delivery_file", "fare_amount").collect()
    assert sorted(tuple(r) for r in rows) == [(month_file(2015, 1), 10.0), (month_file(2015, 2), 2.0), (month_file(2015, 2), 2.0)]


def test_spine_and_skipped_months(spark):
    spine = month_spine(spark, 2015, 2017)
    assert spine.count() == 24
    assert month_spine(spark, 2018, 2018).count() == 0
    landed = spark.createDataFrame([(2015, m) for m in range(1, 13) if m != 8] + [(2016, m) for m in range(1, 13)] + [(2030, 1)], "year int, month int")
    assert [tuple(r) for r in skipped_months(spine, landed).collect()] == [("2015-08", 2015, 8, "missing")]


def test_variant_spine_steps_and_months(spark):
    rows = month_spine(spark, 2015, 2020, step_years=2, months=[1]).collect()
    assert [(r["year"], r["month"], r["end_year"]) for r in rows] == [(2015, 1, 2020), (2017, 1, 2020), (2019, 1, 2020)]


def test_slice_rows_matches_positions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "slice")
    rows = []
    for i in range(60):
        name = month_file(2015, 1) if i % 3 else month_file(2015, 2)
        rows.append(trip(delivery_file=name, fare_amount=float(i)))
    rows += [trip(delivery_file=month_file(2015, 1), fare_amount=5.0)] * 3  # identical rows at different positions
    delivered(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
    df = spark.read.parquet(path)
    wanted = [r for r in rows if r[-1] == month_file(2015, 1)]
    got = slice_rows(df, month_file(2015, 1), 10, 20).orderBy("row_position").collect()
    assert [r["row_position"] for r in got] == list(range(10, 20))
    assert [r["fare_amount"] for r in got] == [w[COLUMNS.index("fare_amount")] for w in wanted[10:20]]
    assert slice_rows(df, month_file(2015, 1), 35, 50).count() == len(wanted) - 35
    assert slice_rows(df, month_file(2015, 1), 500, 510).count() == 0


def test_preview_orders_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame([(2, 1.0), (None, 2.0), (1, float("nan")), (1, 0.5)], "a int, b double")
    rows = [tuple(r) for r in preview(df, "a", 3).collect()]
    assert rows[0] == (None, 2.0) and rows[1] == (1, 0.5)
    assert rows[2][0] == 1 and rows[2][1] != rows[2][1]


def test_slice_rows_on_pure_and_mixed_files(spark, scratch_dir):
    import tempfile

    path = tempfile.mkdtemp(prefix="slice2-", dir=scratch_dir) + "/t"
    # One physical file holds only January rows, another mixes January and February.
    pure = [trip(delivery_file=month_file(2015, 1), fare_amount=float(i)) for i in range(8)]
    mixed = [trip(delivery_file=month_file(2015, 1 + i % 2), fare_amount=float(100 + i)) for i in range(8)]
    delivered(spark, pure).coalesce(1).write.parquet(path + "/a")
    delivered(spark, mixed).coalesce(1).write.parquet(path + "/b")
    df = spark.read.parquet(path + "/a", path + "/b")
    files = sorted({r[0] for r in df.select("_metadata.file_path").collect()})
    ordered = []
    for f in files:
        ordered += [r for r in (pure if "/a/" in f else mixed) if r[-1] == month_file(2015, 1)]
    got = slice_rows(df, month_file(2015, 1), 0, 100).orderBy("row_position").collect()
    assert [r["row_position"] for r in got] == list(range(len(ordered)))
    assert [r["fare_amount"] for r in got] == [o[COLUMNS.index("fare_amount")] for o in ordered]
    for start, end in ((0, 3), (2, 9), (7, 12), (11, 40)):
        part = slice_rows(df, month_file(2015, 1), start, end, block_rows=3).orderBy("row_position").collect()
        assert part == got[start:end]


def test_unreadable_month_is_reported_and_others_load(spark, scratch_dir):
    import tempfile

    work = tempfile.mkdtemp(prefix="months-", dir=scratch_dir)
    for m in (1, 3):
        spark.range(m).withColumnRenamed("id", "x").write.parquet(f"{work}/2015-{m:02d}.parquet")
    # Deliberately not a Parquet file.
    with open(os.path.join(work, "2015-02.parquet"), "w") as f:
        f.write("made up for the test, not Parquet at all")
    got = monthly.read_monthly(spark, work + "/{year}-{month:02d}.parquet", [(2015, 1), (2015, 2), (2015, 3)], ["x"])
    assert got.rows.count() == 4
    assert [(y, m) for y, m, _ in got.missing] == [(2015, 2)] and got.missing[0][2].startswith("unreadable")
