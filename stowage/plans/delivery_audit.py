"""What a re-delivered monthly file changes against its first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stowage.operators.joins import join_small
from stowage.plans import trips
from stowage.settings import IN_LIST_LIMIT
from stowage.sources.deliveries import union_drifting


def _plain_numbers(df: DataFrame) -> DataFrame:
    """NaN as NULL and -0.0 as 0.0, so that equal values are grouped together."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c) + F.lit(0.0)) for c in floating})


def _of_files(df: DataFrame, names: DataFrame, file_col: str) -> DataFrame:
    """Rows of the named files; up to ``IN_LIST_LIMIT`` names reach the scan as a filter."""
    listed = [r[0] for r in names.limit(IN_LIST_LIMIT + 1).collect()]
    if len(listed) <= IN_LIST_LIMIT:
        return df.where(F.col(file_col).isin(listed)) if listed else df.where(F.lit(False))
    return join_small(df, names, file_col, "left_semi")


def changed_rows(first: DataFrame, later: DataFrame, file_col: str = trips.FILE_COLUMN) -> DataFrame:
    """Distinct rows that two deliveries of the same file hold a different number of times.

    Only files in both tables and columns in both are compared, in any row
    order.  Numbers are equal by value whatever their type, NaN equals NULL,
    and texts are compared exactly.  ``old_rows`` and ``new_rows`` count the
    row in either delivery; a corrected row appears once with its old and once
    with its new values.

    Copies are counted on each task before the one shuffle, by all columns, so
    neither a large file nor many copies of a row meet in one task.
    """
    shared = [file_col] + [c for c in first.columns if c in later.columns and c != file_col]
    names = [df.select(file_col).where(F.col(file_col).isNotNull()).distinct() for df in (first, later)]
    both = names[0].intersect(names[1])
    old = _of_files(first.select(*shared), both, file_col)
    new = _of_files(later.select(*shared), both, file_col)
    sided = union_drifting([old.withColumn("old_rows", F.lit(1)), new.withColumn("old_rows", F.lit(0))])
    counted = _plain_numbers(sided).groupBy(*shared).agg(
        F.sum("old_rows").alias("old_rows"), (F.count(F.lit(1)) - F.sum("old_rows")).alias("new_rows")
    )
    return counted.where("old_rows <> new_rows")


def diff_redelivered_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row that a re-delivery adds, removes or changes."""
    return changed_rows(trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir))
