"""Landed trip files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowage.operators.joins import join_small


def with_landing(files: DataFrame, schema: StructType, name_col: str) -> DataFrame:
    """Add where and when each row landed, and ``name_col`` if the rows lack it."""
    meta = F.col("_metadata")
    cols = {
        "_file": meta.getField("file_path"),
        "_row": meta.getField("row_index"),
        "_landed": meta.getField("file_modification_time"),
    }
    if name_col not in schema.names:
        cols[name_col] = meta.getField("file_name")
    return files.withColumns(cols)


def landed_trips(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    name_col: str = "delivery_file",
) -> DataFrame:
    """Rows of files landing under ``landing_dir``, with ``_file``, ``_row``
    (position in the file) and ``_landed`` (the file's modification time).

    Each file is read whole inside one micro-batch, in landing order.  When
    the rows carry no ``name_col``, the delivered name is the file's own name
    (monthly files landed as ``trips_YYYY-MM.parquet``).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_landing(reader.parquet(landing_dir), schema, name_col)


def landed_so_far(spark: SparkSession, landing_dir: str, schema: StructType, names: list[str], name_col: str = "delivery_file") -> DataFrame:
    """All rows landed under ``landing_dir`` for the delivered ``names``, with
    the columns that ``landed_trips`` adds."""
    rows = with_landing(spark.read.schema(schema).parquet(landing_dir), schema, name_col)
    return rows.where(F.col(name_col).isin(names))


def latest_delivery_rows(landed: DataFrame, name_col: str) -> DataFrame:
    """Rows of the latest delivery of each delivered name.

    The files of one Spark write carry the same id in their names
    (``part-00000-<id>...``) and are one delivery; any other file is a
    delivery of its own.  A later delivery supersedes earlier ones.  The
    comparison runs on a table with one row per delivery.
    """
    write_id = F.regexp_extract("_file", r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$", 1)
    rows = landed.withColumn("_delivery", F.when(write_id != "", write_id).otherwise(F.col("_file")))
    times = rows.groupBy(name_col, "_delivery").agg(F.max("_landed").alias("_landed"))
    latest = times.groupBy(name_col).agg(F.max(F.struct("_landed", "_delivery")).getField("_delivery").alias("_latest"))
    return join_small(rows, latest, on=name_col).where(F.col("_delivery") == F.col("_latest")).drop("_delivery", "_latest")
