"""Approximate per-group statistics with bounded error and bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], column: str, out_col: str, rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct non-NULL ``column`` values.

    Each group keeps a fixed-size sketch whatever its row count; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(out_col))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
    count_col: str = "n",
) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``column``.

    ``percentile_approx`` keeps a bounded summary per group; each result's rank
    lies within ``n / accuracy`` of the requested rank.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(column, list(probabilities), accuracy).alias("_q"),
    )
    return agg.select(*by, count_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, by: Sequence[str], column: str, min_share: float, count_col: str = "trips_est", share_col: str = "share_est") -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of their group's rows.

    Counts per (group, value) are partial-aggregated on each task before the
    shuffle, so a value held by a third of the rows is combined locally, and
    the counts are exact (zero count error).
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("_c"))
    totals = per_value.withColumn("_total", F.sum("_c").over(Window.partitionBy(*by)))
    return totals.where(F.col("_c") >= F.lit(min_share) * F.col("_total")).select(
        *by,
        column,
        F.col("_c").cast("double").alias(count_col),
        (F.col("_c") / F.col("_total")).alias(share_col),
    )
