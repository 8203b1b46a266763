"""Where the warehouse's layers and tables live.

Tables are Parquet folders under one root: ``raw/`` for landed rows,
``staged/`` and ``zoned/`` for the staged models, ``clean/`` for the star
schema.  The root must be a folder every executor can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stowage.settings import new_work_dir


@dataclass(frozen=True)
class Warehouse:
    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def raw_trips(self) -> str:
        return self.table("raw", "yellow_taxi_trips")

    @property
    def raw_files(self) -> str:
        return self.table("raw", "streamed_files")

    @property
    def raw_zones(self) -> str:
        return self.table("raw", "zones")

    @property
    def staged_trips(self) -> str:
        return self.table("staged", "stg_taxi_trips")

    @property
    def staged_zones(self) -> str:
        return self.table("staged", "stg_zones")

    @property
    def zoned_trips(self) -> str:
        return self.table("zoned", "int_taxi_trips_zones_joined")

    @property
    def fact(self) -> str:
        return self.table("clean", "fact_trips")

    @property
    def rejected(self) -> str:
        return self.table("clean", "rejected_trips")

    @property
    def fact_batches(self) -> str:
        return self.table("clean", "fact_stream_batches")

    def report(self, name: str) -> str:
        return self.table("reports", name)

    def dimension(self, name: str) -> str:
        return self.table("clean", name)


def read_raw(spark: SparkSession, wh: Warehouse):
    """The raw table, read with its declared schema (no inference; partition
    columns typed whatever the session's inference settings)."""
    from stowage.plans.trips import RAW_SCHEMA

    return spark.read.schema(RAW_SCHEMA).parquet(wh.raw_trips)


def read_fact(spark: SparkSession, wh: Warehouse):
    """The fact table, read with its declared schema."""
    from stowage.plans.trips import FACT_SCHEMA

    return spark.read.schema(FACT_SCHEMA).parquet(wh.fact)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a fresh folder under the shared checkpoint folder."""
    return Warehouse(new_work_dir(spark, name))


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Expose the warehouse's stored tables as temporary views under their
    table names (``yellow_taxi_trips``, ``fact_trips``, ``dim_vendor``, ...),
    for ad-hoc SQL.  Returns the names registered."""
    from pyspark.errors import AnalysisException

    layers = {"raw": ["yellow_taxi_trips", "zones"], "staged": ["stg_taxi_trips", "stg_zones"],
              "zoned": ["int_taxi_trips_zones_joined"],
              "clean": ["dim_vendor", "dim_payment_type", "dim_pickup_location", "dim_dropoff_location",
                        "fact_trips", "rejected_trips"]}
    names = []
    for layer, tables in layers.items():
        for name in tables:
            try:
                spark.read.parquet(wh.table(layer, name)).createOrReplaceTempView(name)
            except AnalysisException:
                continue
            names.append(name)
    return names
