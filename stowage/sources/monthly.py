"""Reading monthly files named by a path template, tolerating gaps and drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.sources.deliveries import union_drifting


@dataclass
class MonthlyRead:
    rows: DataFrame  # rows of every readable month, with year and month columns
    missing: list[tuple[int, int, str]]  # (year, month, reason) of months that could not be read


def read_monthly(
    spark: SparkSession,
    path_template: str,
    months: Iterable[tuple[int, int]],
    columns: Sequence[str],
    types: Mapping[str, str] | None = None,
    year_col: str = "source_year",
    month_col: str = "source_month",
) -> MonthlyRead:
    """Read ``columns`` of the monthly files ``path_template.format(year=, month=)``.

    A month whose file is absent, has no readable footer or lacks a column is reported in
    ``missing`` and the others are read.  Each month is its own lazy scan,
    cast to ``types`` and tagged with the requested year and month (not taken
    from the rows); the scans are stacked by name with drifting types widened,
    so a column that is bigint in one file and double in another still loads.
    Only file footers are read before the union.
    """
    frames: list[DataFrame] = []
    missing: list[tuple[int, int, str]] = []
    for year, month in months:
        path = path_template.format(year=year, month=month)
        try:
            df = spark.read.parquet(path)
        except AnalysisException:
            missing.append((year, month, "missing"))
            continue
        except (PySparkException, Py4JJavaError) as error:
            missing.append((year, month, f"unreadable: {str(error).splitlines()[0]}"))
            continue
        absent = [c for c in columns if c not in df.columns]
        if absent:
            missing.append((year, month, f"lacks {', '.join(absent)}"))
            continue
        cols = [F.col(c).cast(types[c]).alias(c) if types and c in types else F.col(c) for c in columns]
        frames.append(df.select(*cols, F.lit(year).cast("int").alias(year_col), F.lit(month).cast("int").alias(month_col)))
    if not frames:
        schema = ", ".join(f"`{c}` {(types or {}).get(c, 'string')}" for c in columns)
        empty = spark.createDataFrame([], f"{schema}, {year_col} int, {month_col} int")
        return MonthlyRead(rows=empty, missing=missing)
    return MonthlyRead(rows=union_drifting(frames), missing=missing)
