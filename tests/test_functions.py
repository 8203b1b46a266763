"""Column expressions: rounding, cents, durations, labels, file lineage."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stowage.functions import decode, file_month, file_year, month_label, nan_to_null, round_half_up, to_cents, to_int_half_even, wall_minutes


def test_int_cast_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(to_int_half_even("x")).collect()] == [2, 3, 4, -2, None]


def test_nan_becomes_null_and_null_stays(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, None, 1.5]


def test_cents_and_overflow(spark):
    df = spark.createDataFrame([(12.345,), (1.0,), (None,)], "x double")
    assert [r[0] for r in df.select(to_cents("x")).collect()] == [Decimal("12.35"), Decimal("1.00"), None]
    big = spark.createDataFrame([(1e12,)], "x double")
    with pytest.raises(Exception):
        big.select(to_cents("x")).collect()


def test_round_half_up_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (0.01,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01")]


def test_wall_minutes_ignore_daylight_saving(spark):
    # The clocks in New York jump from 02:00 to 03:00 on 2015-03-08; a zone-less
    # difference still counts 80 wall-clock minutes.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2015, 3, 8, 1, 50), dt.datetime(2015, 3, 8, 3, 10)), (dt.datetime(2015, 3, 8, 1, 50), None)],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r[0] for r in df.select(wall_minutes("a", "b")).collect()] == [80.0, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fractional_and_negative_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 1, 1, 0, 0, 0), dt.datetime(2014, 12, 31, 23, 59, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(wall_minutes("a", "b")).first()[0] == -0.5


def test_decode_labels_with_default(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (None,)], "c int")
    out = [r[0] for r in df.select(decode(F.col("c"), {1: "one", 2: "two"}, "other")).collect()]
    assert out == ["one", "two", "other", None]


def test_file_lineage(spark):
    df = spark.createDataFrame([("trips_2016-08.parquet",), ("other.csv",), (None,)], "f string")
    rows = df.select(file_year("f"), file_month("f"), month_label(file_year("f"), file_month("f"))).collect()
    assert [tuple(r) for r in rows] == [(2016, 8, "2016-08"), (None, None, None), (None, None, None)]
