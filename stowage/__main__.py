"""Command line: run the warehouse jobs on the current Spark session.

    python -m stowage ingest --warehouse W --first PATH [--later PATH] [--start-year Y --end-year Y]
    python -m stowage build-star --warehouse W
    python -m stowage backfill --warehouse W --first PATH [--later PATH] [--start-year Y --cap-year Y]
    python -m stowage refresh --warehouse W --months 2015-06,2017-11
    python -m stowage cluster --warehouse W
    python -m stowage quarantine --warehouse W [--months ...]
    python -m stowage zoned --warehouse W --zones PATH
    python -m stowage reconcile --warehouse W
    python -m stowage report NAME --warehouse W [--output PATH]

With ``spark-submit`` the session comes from the cluster's configuration.
Small summaries (load plans, skipped months, quality figures) are printed;
reports are printed or, with ``--output``, written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from stowage.plans import raw_load, reports, star, trips, zoned
from stowage.plans.warehouse import Warehouse, read_raw
from stowage.sources import read_csv

# Reports that run on the stored star, by name.
STAR_REPORTS = {
    "revenue_by_vendor": reports.revenue_by_vendor,
    "revenue_by_payment_type": reports.revenue_by_payment_type,
    "vendor_monthly_revenue": reports.vendor_monthly_revenue,
    "monthly_trip_summary": reports.monthly_trip_summary,
    "trips_by_pickup_zone": reports.trips_by_pickup_zone,
    "top_routes_per_month": reports.top_routes_per_month,
    "hourly_demand_profile": reports.hourly_demand_profile,
    "payment_mix_by_month": reports.payment_mix_by_month,
    "approx_duration_quantiles": reports.approx_duration_quantiles,
    "approx_pickup_heavy_hitters": reports.pickup_heavy_hitters,
    "zone_pair_duration_outliers": reports.zone_pair_duration_outliers,
}
# Reports that run on the raw table, by name.
RAW_REPORTS = {
    "raw_quality_report": reports.raw_quality_report,
    "raw_month_inventory": reports.raw_month_inventory,
    "rejected_trip_reasons": reports.rejected_trip_reasons,
    "duplicate_trip_report": reports.duplicate_trip_report,
    "late_trip_report": reports.late_trip_report,
    "dimension_row_counts": reports.dimension_row_counts,
    "approx_distinct_zones_per_month": reports.approx_distinct_zones_per_month,
}


def _months(text: str | None) -> list[tuple[int, int]]:
    if not text:
        return []
    out = []
    for label in text.split(","):
        y, m = label.strip().split("-")
        out.append((int(y), int(m)))
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m stowage", description="Trip warehouse jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name: str, **kw) -> argparse.ArgumentParser:
        cmd = sub.add_parser(name, **kw)
        cmd.add_argument("--warehouse", required=True, help="warehouse root folder, shared by all executors")
        return cmd

    ingest = add("ingest", help="land monthly deliveries into the raw table")
    ingest.add_argument("--first", required=True, help="Parquet path of the first deliveries")
    ingest.add_argument("--later", help="Parquet path of re-deliveries that supersede files of the same name")
    ingest.add_argument("--start-year", type=int, default=trips.SPINE_START_YEAR)
    ingest.add_argument("--end-year", type=int, default=trips.SPINE_END_YEAR, help="first year not loaded")
    add("build-star", help="update dimensions and append missing fact months")
    back = add("backfill", help="ingest year after year up to a cap, then build the star once")
    back.add_argument("--first", required=True, help="Parquet path of the first deliveries")
    back.add_argument("--later", help="Parquet path of re-deliveries")
    back.add_argument("--start-year", type=int, default=trips.SPINE_START_YEAR)
    back.add_argument("--cap-year", type=int, default=trips.SPINE_END_YEAR, help="first year not loaded")
    refresh = add("refresh", help="rebuild the fact rows of named months")
    refresh.add_argument("--months", required=True, help="comma-separated YYYY-MM")
    add("cluster", help="rewrite the fact ordered by pickup time within each month")
    quarantine = add("quarantine", help="store rejected raw trips with their failed rules")
    quarantine.add_argument("--months", help="comma-separated YYYY-MM; all months when omitted")
    zones = add("zoned", help="load zones, build staged and zoned trips, run their tests")
    zones.add_argument("--zones", required=True, help="zone lookup: Parquet, or CSV with a header when it ends in .csv")
    add("reconcile", help="per month: raw, rejected and fact rows, and whether they balance")
    report = add("report", help="run a report on the warehouse")
    report.add_argument("name", choices=sorted({**STAR_REPORTS, **RAW_REPORTS}))
    report.add_argument("--output", help="write the report here as Parquet instead of printing it")
    return p


def _print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under a header, one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"stowage-{args.command}").getOrCreate()
    wh = Warehouse(args.warehouse)
    if args.command == "ingest":
        later = spark.read.parquet(args.later) if args.later else None
        done = raw_load.ingest_raw(spark, wh, spark.read.parquet(args.first), later, args.start_year, args.end_year)
        raw_load.store_ingest_reports(done, wh)
        for r in done.load.plan:
            print(f"{r['source_year']}-{r['source_month']:02d} {r['action']} {r['rows_after']} rows")
        for r in done.skipped.collect():
            print(f"{r['label']} skipped: {r['reason']}")
    elif args.command == "build-star":
        built = star.build_star(spark, wh)
        print("members added:", built.added_members)
        print("months added:", [f"{y}-{m:02d}" for y, m in built.added_months])
        built.quality.show(truncate=False)
    elif args.command == "backfill":
        later = spark.read.parquet(args.later) if args.later else None
        report = star.backfill(spark, wh, spark.read.parquet(args.first), later, args.start_year, args.cap_year)
        _print_rows(report.orderBy(*trips.PARTITION_COLUMNS))
    elif args.command == "refresh":
        print("months refreshed:", star.refresh_fact_months(spark, wh, _months(args.months)))
    elif args.command == "cluster":
        star.cluster_fact(spark, wh)
    elif args.command == "quarantine":
        star.quarantine_rejected(spark, wh, _months(args.months) or None)
    elif args.command == "zoned":
        # Staging reads the raw table, whose names are the lower-cased source names.
        lookup = read_csv(spark, args.zones, null_tokens=()) if args.zones.endswith(".csv") else spark.read.parquet(args.zones)
        built = zoned.build_zoned_trips(spark, wh, read_raw(spark, wh), lookup)
        for name in ("not_null", "relationship", "accepted_values"):
            print(name)
            _print_rows(getattr(built, name))
    elif args.command == "reconcile":
        result = star.reconcile_fact_months(spark, wh).orderBy(*trips.PARTITION_COLUMNS)
        _print_rows(result)
        if result.where("NOT balanced").limit(1).count():
            return 1
    elif args.command == "report":
        if args.name in STAR_REPORTS:
            out = STAR_REPORTS[args.name](star.star_facts(spark, wh))
        else:
            out = RAW_REPORTS[args.name](read_raw(spark, wh))
        if args.output:
            out.write.mode("overwrite").parquet(args.output)
        else:
            _print_rows(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
