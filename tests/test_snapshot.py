"""Snapshot loads keep every row; imputation round-trips through CSV."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stowage.plans.snapshot import impute_and_export, snapshot_load
from tests.builders import delivered, trip


def test_snapshot_batches_keep_every_row(spark, scratch_dir):
    target = tempfile.mkdtemp(prefix="snap-", dir=scratch_dir) + "/t"
    rows = [trip(fare_amount=float(i), passenger_count=float("nan") if i == 3 else 1.0) for i in range(25)]
    out = snapshot_load(spark, delivered(spark, rows).coalesce(1), target, batch_rows=10)
    assert out.count() == 25
    assert "vendor_id" in out.columns and "pu_location_id" in out.columns and "index" not in out.columns
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 3
    again = snapshot_load(spark, delivered(spark, rows), target, batch_rows=10)
    assert again.count() == 25


def test_impute_round_trip(spark, scratch_dir):
    target = tempfile.mkdtemp(prefix="csv-", dir=scratch_dir) + "/out"
    df = spark.createDataFrame(
        [(22.0, 7.25, 0, 3, 1, 0), (None, 71.3, 0, 1, 1, 1), (26.0, None, 1, 3, 0, 1), (0.42, 8.05, 2, 2, 0, 1)],
        "Age double, Fare double, Parch bigint, Pclass bigint, SibSp bigint, Survived bigint",
    ).withColumn("Name", F.lit('Doe, "Mr." (x)'))
    out = impute_and_export(spark, df, target)
    rows = sorted(tuple(r) for r in out.collect())
    assert (26.0, 8.05, 1, 3, 0, 1) in rows and (22.0, 71.3, 0, 1, 1, 1) in rows
    assert out.columns == ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]


def test_impute_errors(spark, scratch_dir):
    target = tempfile.mkdtemp(prefix="csv-", dir=scratch_dir) + "/out"
    missing = spark.createDataFrame([(1.0,)], "Age double")
    with pytest.raises(ValueError):
        impute_and_export(spark, missing, target)
    empty = spark.createDataFrame([(None, 1.0, 1, 1, 1, 1)], "Age double, Fare double, Parch bigint, Pclass bigint, SibSp bigint, Survived bigint")
    with pytest.raises(ValueError):
        impute_and_export(spark, empty, target)
