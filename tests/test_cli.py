"""The command line drives the jobs end to end on small built rows."""

import tempfile

from stowage.__main__ import main
from tests.builders import delivered, month_file, trip


def test_cli_ingest_build_report(spark, scratch_dir, capsys):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch_dir)
    first, later = root + "/first", root + "/later"
    delivered(spark, [trip(delivery_file=month_file(2015, m)) for m in (1, 2, 3) for _ in range(2)]).write.parquet(first)
    delivered(spark, [trip(delivery_file=month_file(2015, 2), VendorID=2)] * 3).write.parquet(later)
    wh = root + "/wh"
    assert main(["ingest", "--warehouse", wh, "--first", first, "--later", later, "--end-year", "2016"], spark) == 0
    out = capsys.readouterr().out
    assert "2015-02 fresh 3 rows" in out and "2015-04 skipped: missing" in out
    assert main(["build-star", "--warehouse", wh], spark) == 0
    assert main(["report", "revenue_by_vendor", "--warehouse", wh, "--output", root + "/rev"], spark) == 0
    rows = {r[0]: str(r[1]) for r in spark.read.parquet(root + "/rev").collect()}
    assert rows == {"Creative Mobile Technologies": "53.20", "VeriFone Inc": "39.90"}
    assert main(["reconcile", "--warehouse", wh], spark) == 0
    assert main(["quarantine", "--warehouse", wh], spark) == 0
    assert main(["cluster", "--warehouse", wh], spark) == 0
    assert main(["refresh", "--warehouse", wh, "--months", "2015-02"], spark) == 0
    assert spark.read.parquet(wh + "/clean/fact_trips").count() == 7


def test_cli_zoned_from_csv(spark, scratch_dir, capsys):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch_dir)
    first, wh = root + "/first", root + "/wh"
    rows = [trip(PULocationID=1, DOLocationID=2), trip(PULocationID=1, DOLocationID=9), trip(PULocationID=7, DOLocationID=2)]
    delivered(spark, rows).write.parquet(first)
    # A zone lookup made up for the test.
    with open(root + "/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,Alpha,One,Boro Zone\n2,N/A,NA,N/A\n9,Beta,Nine ,Core Zone\n")
    assert main(["ingest", "--warehouse", wh, "--first", first, "--end-year", "2016"], spark) == 0
    assert main(["zoned", "--warehouse", wh, "--zones", root + "/zones.csv"], spark) == 0
    zoned_rows = spark.read.parquet(wh + "/zoned/int_taxi_trips_zones_joined").select("pickup_location_name", "dropoff_location_name").collect()
    assert sorted((tuple(r) for r in zoned_rows), key=str) == sorted([("One", None), ("One", "Nine ")], key=str)
    assert "pickup_location" in capsys.readouterr().out


def test_cli_backfill(spark, scratch_dir, capsys):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch_dir)
    first = root + "/first"
    delivered(spark, [trip(delivery_file=month_file(y, 1)) for y in (2015, 2016, 2017)] + [trip(delivery_file=month_file(2016, 5), trip_distance=0.0)]).write.parquet(first)
    assert main(["backfill", "--warehouse", root + "/wh", "--first", first, "--start-year", "2015", "--cap-year", "2017"], spark) == 0
    out = capsys.readouterr().out
    assert "2015" in out and "2016" in out and "2017 " not in out
    months = {(r[0], r[1]) for r in spark.read.parquet(root + "/wh/raw/yellow_taxi_trips").select("source_year", "source_month").distinct().collect()}
    assert months == {(2015, 1), (2016, 1), (2016, 5)}
