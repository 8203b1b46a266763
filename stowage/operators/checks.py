"""Data tests.  Each returns a DataFrame of offending values or a pass row,
never raising on the data itself, so reports can be stored and compared."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.sources.files import read_table, table_exists


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``failing_rows`` (NULL count), ``passed``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failing_rows)").select(
        "column_name",
        F.col("failing_rows").cast("bigint"),
        (F.col("failing_rows") == 0).alias("passed"),
    )


def relationship(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL ``child_col`` values absent from ``parent_col``, with their row counts.

    The child side is counted per value first (partial aggregation), so the
    anti join sees one row per distinct value, and a repeated parent value
    changes nothing.
    """
    per_value = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("failing_rows"))
    parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return per_value.join(parents, on=child_col, how="left_anti")


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values`` with its row count."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )


def value_range(df: DataFrame, column: str, low, high, unit: Sequence[str] | None = None) -> DataFrame:
    """One row: number of units (distinct ``unit`` rows, or rows), those whose
    ``column`` is NULL or outside ``[low, high]``, and ``passed``."""
    units = df.select(*unit).distinct() if unit else df
    bad = F.col(column).isNull() | ~F.col(column).between(low, high)
    return units.agg(F.count(F.lit(1)).alias("months"), F.count_if(bad).alias("failing_months")).select(
        F.col("months").cast("bigint"),
        F.col("failing_months").cast("bigint"),
        ((F.col("failing_months") == 0) & (F.col("months") > 0)).alias("passed"),
    )


def unique_keys(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Violations of ``unique`` and ``not null`` on each column.

    One row per value occurring more than once, and one row with a NULL
    ``key_value`` counting NULLs.  Columns: ``table_name``, ``column_name``,
    ``key_value`` (bigint), ``occurrences``.
    """
    parts = []
    for c in columns:
        parts.append(
            df.groupBy(F.col(c).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("key_value").cast("bigint"),
                F.col("occurrences").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_ready(spark: SparkSession, table: str) -> DataFrame:
    """One row: ``table_exists``, ``row_count`` (0 when absent) and ``ready``."""
    exists = table_exists(spark, table)
    if exists:
        counted = read_table(spark, table).agg(F.count(F.lit(1)).alias("row_count"))
    else:
        counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
    return counted.select(
        F.lit(exists).alias("table_exists"),
        F.col("row_count").cast("bigint"),
        (F.lit(exists) & (F.col("row_count") > 0)).alias("ready"),
    )
