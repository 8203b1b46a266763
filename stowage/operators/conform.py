"""Conforming delivered columns: names, types, NaN and load-unit lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stowage.functions.columns import FILE_MONTH_PATTERN, file_month, file_year, nan_to_null


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names and turn spaces into underscores."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Lower-case names, then rename those in ``mapping``; absent names are ignored."""
    df = df.toDF(*[c.lower() for c in df.columns])
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each present column named in ``types``; others are left alone."""
    present = {c: F.col(c).cast(t) for c, t in types.items() if c in df.columns}
    return df.withColumns(present) if present else df


def narrow_floats(df: DataFrame) -> DataFrame:
    """Store every double column as float."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return df.withColumns({c: F.col(c).cast("float") for c in doubles}) if doubles else df


def nans_to_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the floating-point columns (or in ``columns``)."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    targets = [c for c in (columns or floating) if c in floating]
    return df.withColumns({c: nan_to_null(c) for c in targets}) if targets else df


def add_file_lineage(
    df: DataFrame,
    file_col: str,
    year_col: str = "source_year",
    month_col: str = "source_month",
    pattern: str = FILE_MONTH_PATTERN,
) -> DataFrame:
    """Add the load unit's year and month parsed from the delivered file name."""
    return df.withColumns({year_col: file_year(file_col, pattern), month_col: file_month(file_col, pattern)})
