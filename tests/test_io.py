"""Monthly file reads with gaps and drift, CSV null tokens, name handling, table setup."""

import os
import tempfile

import pytest

from stowage.operators.conform import narrow_floats, normalize_names, rename_columns
from stowage.sinks import ensure_table, materialize
from stowage.sources import read_csv, read_monthly


def test_read_monthly_skips_gaps_and_reconciles_drift(spark, scratch_dir):
    land = tempfile.mkdtemp(prefix="land-", dir=scratch_dir)
    spark.createDataFrame([(1, 2.0, "x")], "VendorID bigint, fare double, other string").write.parquet(f"{land}/trips_2015-01.parquet")
    spark.createDataFrame([(2, 3)], "VendorID int, fare bigint").write.parquet(f"{land}/trips_2015-02.parquet")
    spark.createDataFrame([(3,)], "VendorID bigint").write.parquet(f"{land}/trips_2015-04.parquet")
    got = read_monthly(spark, land + "/trips_{year}-{month:02d}.parquet", [(2015, m) for m in (1, 2, 3, 4)], ["VendorID", "fare"], {"VendorID": "smallint", "fare": "float"})
    assert sorted(tuple(r) for r in got.rows.collect()) == [(1, 2.0, 2015, 1), (2, 3.0, 2015, 2)]
    assert got.rows.dtypes[:2] == [("VendorID", "smallint"), ("fare", "float")]
    assert got.missing == [(2015, 3, "missing"), (2015, 4, "lacks fare")]


def test_read_csv_null_tokens(spark, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch_dir), "zones.csv")
    # A zone lookup made up for the test: NA tokens, a trailing space, a quoted comma, a non-ASCII name.
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone\n1,N/A,NA\n2,Queens ,"Jamaica, NA"\n3,,Ärea\n')
    rows = read_csv(spark, path, "LocationID bigint, Borough string, Zone string").orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, None, None), (2, "Queens ", "Jamaica, NA"), (3, None, "Ärea")]


def test_name_normalizing_and_renames(spark):
    df = spark.createDataFrame([(1, 2.0)], "`VendorID` int, ` Trip Distance ` double")
    assert normalize_names(df).columns == ["vendorid", "trip_distance"]
    clash = spark.createDataFrame([(1, 2)], "`A` int, `a` int")
    with pytest.raises(ValueError):
        normalize_names(clash)
    renamed = rename_columns(spark.createDataFrame([(1, 2)], "VendorID int, PULocationID int"), {"vendorid": "vendor_id", "ratecodeid": "rate_code_id"})
    assert renamed.columns == ["vendor_id", "pulocationid"]
    assert narrow_floats(spark.createDataFrame([(1.5, 1)], "x double, y int")).dtypes == [("x", "float"), ("y", "int")]


def test_ensure_table_and_materialize(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="mat-", dir=scratch_dir)
    assert ensure_table("a int, b string", root + "/t") is True
    assert ensure_table("a int, b string", root + "/t") is False
    assert spark.read.parquet(root + "/t").count() == 0
    df = spark.createDataFrame([(1,)], "a int")
    assert materialize(df, "stg_model", "silver").count() == 1
    assert spark.catalog.tableExists("stg_model")
    assert materialize(df, "bronze_model", "bronze", path=root + "/b").count() == 1
    with pytest.raises(ValueError):
        materialize(df, "gold_model", "gold")


def test_month_predicates():
    from stowage.sources import month_predicates

    assert month_predicates([(2015, 6), (2017, 11)]) == [
        "source_year = 2015 AND source_month = 6",
        "source_year = 2017 AND source_month = 11",
    ]
