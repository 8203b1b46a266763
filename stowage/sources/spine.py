"""Month spines: the list of load units a job expects, and those with no delivery."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import month_label


def month_spine(
    spark: SparkSession,
    start_year: int,
    end_year: int,
    step_years: int = 1,
    months: Iterable[int] = range(1, 13),
) -> DataFrame:
    """``(label, year, end_year, month)`` for every ``step_years``-th year in
    ``[start_year, end_year)`` and each month in ``months``.

    Built with ``sequence``/``explode`` so it is an ordinary DataFrame that can
    be joined with landed data.  Empty when ``start_year >= end_year``.
    """
    wanted = sorted(set(int(m) for m in months))
    if start_year >= end_year or not wanted:
        return spark.createDataFrame([], "label string, year int, end_year int, month int")
    years = F.sequence(F.lit(start_year), F.lit(end_year - 1), F.lit(step_years))
    return (
        spark.range(1)
        .select(F.explode(years).alias("year"))
        .select("year", F.explode(F.array(*[F.lit(m) for m in wanted])).alias("month"))
        .select(
            month_label("year", "month").alias("label"),
            F.col("year").cast("int").alias("year"),
            F.lit(end_year).cast("int").alias("end_year"),
            F.col("month").cast("int").alias("month"),
        )
    )


def skipped_months(spine: DataFrame, delivered: DataFrame, reason: str = "missing") -> DataFrame:
    """Spine months with no delivered load unit.

    ``delivered`` carries ``year`` and ``month`` of each landed unit; it is
    reduced to distinct months before the anti join, so the join input is
    small however many rows were delivered.
    """
    landed = delivered.select("year", "month").distinct()
    return (
        spine.join(landed, on=["year", "month"], how="left_anti")
        .select("label", "year", "month", F.lit(reason).alias("reason"))
    )
