"""Every layer of the warehouse as named tables that other sessions can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.plans import star, trips, zoned
from stowage.plans.raw_load import load_deliveries
from stowage.plans.warehouse import Warehouse, new_warehouse, read_raw


def published_tables(wh: Warehouse) -> dict[tuple[str, str], str]:
    """``(schema, table) -> folder`` of all published tables."""
    return {
        ("raw", "taxi_trips"): wh.raw_trips,
        ("raw", "zones"): wh.raw_zones,
        ("bronze", "stg_taxi_trips"): wh.staged_trips,
        ("bronze", "stg_zones"): wh.staged_zones,
        ("silver", "int_taxi_trips_zones_joined"): wh.zoned_trips,
        **{("clean", dim.name): wh.dimension(dim.name) for dim in star.DIMENSIONS},
        ("clean", "fact_trips"): wh.fact,
    }


def build_layers(spark: SparkSession, wh: Warehouse, first: DataFrame, later: DataFrame | None, lookup: DataFrame) -> None:
    """Load the raw tables and build all models from them; safe to run again."""
    load_deliveries(spark, wh, first, later)
    star.build_star(spark, wh)
    zoned.build_zoned_trips(spark, wh, read_raw(spark, wh), lookup)


def register_table(spark: SparkSession, schema: str, name: str, folder: str) -> None:
    """Point the catalogue's ``schema.name`` at the Parquet table in ``folder``.

    Only an entry for files kept elsewhere is replaced; a table whose files
    belong to the catalogue would lose them, so that is an error.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    full = f"`{schema}`.`{name}`"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{schema}.{name} exists and keeps its own files")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=folder, source="parquet")
    # The catalogue lists partitions itself and starts without any.
    if any(c.isPartition for c in spark.catalog.listColumns(full)):
        spark.catalog.recoverPartitions(full)


def publish(spark: SparkSession, wh: Warehouse) -> None:
    """Register all tables of a built warehouse by name; schemas are made when absent."""
    for (schema, name), folder in published_tables(wh).items():
        register_table(spark, schema, name, folder)


def published_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``layer``, ``table_name`` and ``row_count`` as a session that wrote none of the tables reads them."""
    reader = spark.newSession()
    rows = [(schema, name, reader.table(f"`{schema}`.`{name}`").count()) for schema, name in published_tables(wh)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def publish_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "published")
    build_layers(spark, wh, trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir), trips.zone_lookup(spark, data_dir))
    publish(spark, wh)
    return published_counts(spark, wh)
