"""Looking at landed trip files: monthly scans, stacking deliveries, gaps,
profiles, previews and positional slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import file_month, file_year
from stowage.operators.conform import add_file_lineage, cast_columns, nans_to_nulls
from stowage.operators.joins import join_small
from stowage.operators.stats import null_counts, profile
from stowage.plans import trips
from stowage.sources.deliveries import union_drifting
from stowage.sources.files import with_row_position
from stowage.sources.spine import month_spine, skipped_months

# Row indexes per block when a slice looks for its place in a file.
SLICE_BLOCK_ROWS = 1 << 16


def scan_monthly(landed: DataFrame, start_year: int = trips.SPINE_START_YEAR, end_year: int = trips.SPINE_END_YEAR) -> DataFrame:
    """The 13 kept columns of every landed row of months in ``[start_year, end_year)``,
    narrowed (vendor tinyint, other numbers float, NaN as NULL), with
    ``source_year`` (smallint) and ``source_month`` (tinyint) from the file name.

    A NULL vendor stays NULL and does not drop its month.
    """
    kept = add_file_lineage(nans_to_nulls(landed.select(*trips.SOURCE_COLUMNS, trips.FILE_COLUMN)), trips.FILE_COLUMN)
    kept = kept.where((F.col("source_year") >= start_year) & (F.col("source_year") < end_year))
    typed = cast_columns(kept, {**trips.SCAN_TYPES, "source_year": "smallint", "source_month": "tinyint"})
    return typed.select(*trips.SOURCE_COLUMNS, "source_year", "source_month")


def delivered_months(landed: DataFrame) -> DataFrame:
    """``(year, month)`` of every delivered file name, one row each."""
    names = landed.select(trips.FILE_COLUMN).distinct()
    return names.select(file_year(trips.FILE_COLUMN).alias("year"), file_month(trips.FILE_COLUMN).alias("month"))


def preview(df: DataFrame, first: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by ``first`` then every other column,
    ascending, NULL first (NaN sorts after every number).  A distributed
    top-n: each task keeps ``n`` rows."""
    order = [F.col(first).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != first]
    return df.orderBy(*order).limit(n)


def slice_rows(
    landed: DataFrame,
    file_name: str,
    start: int,
    end: int,
    position_col: str = "row_position",
    block_rows: int = SLICE_BLOCK_ROWS,
) -> DataFrame:
    """Rows ``start .. end - 1`` (0-based) of one delivered file, in delivered order.

    ``landed`` must come straight from a Parquet read.  Delivered order is
    (physical file, row index), and a row's position counts the rows of the
    same delivered file before it.  Rows are first counted in blocks of
    ``block_rows`` row indexes; only blocks that overlap the range rank their
    rows, each on its own, so no task sorts a whole file.
    """
    block = ["_file", "_block"]
    rows = with_row_position(landed).where(F.col(trips.FILE_COLUMN) == F.lit(file_name))
    rows = rows.withColumn("_block", F.floor(F.col("_row") / block_rows))
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    wanted = sizes.where((F.col("_offset") < end) & (F.col("_offset") + F.col("_n") > start)).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("_row"))
    placed = join_small(rows, wanted, on=block).withColumn("_rank", rank)
    out = placed.withColumn(position_col, (F.col("_offset") + F.col("_rank") - 1).cast("bigint"))
    return out.where((F.col(position_col) >= start) & (F.col(position_col) < end)).select(*landed.columns, position_col)


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def scan_monthly_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_monthly(trips.first_deliveries(spark, data_dir))


def union_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_drifting([trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir)])


def skipped_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = month_spine(spark, trips.SPINE_START_YEAR, trips.SPINE_END_YEAR)
    return skipped_months(spine, delivered_months(trips.first_deliveries(spark, data_dir)))


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(trips.first_deliveries(spark, data_dir))


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(trips.first_deliveries(spark, data_dir))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(trips.first_deliveries(spark, data_dir), "tpep_pickup_datetime", 5)


def slice_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 10 to 19 of the January 2015 file, as a resumed load would read them."""
    return slice_rows(trips.first_deliveries(spark, data_dir), "trips_2015-01.parquet", 10, 20)
