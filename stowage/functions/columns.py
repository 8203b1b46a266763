"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A load unit's year and month are read from the delivered file's name,
# ``trips_2016-08.parquet``; files of other names belong to no month.
FILE_MONTH_PATTERN = r"^trips_(\d{4})-(\d{2})\.parquet$"

_MICROS_PER_MINUTE = 60_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged.

    Spark orders NaN above every number and treats ``NaN > 0`` as true, so
    floating-point inputs are cleaned with this before any comparison.
    """
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_int_half_even(c: Column | str) -> Column:
    """Round to the nearest integer, ties to even (2.5 -> 2, 3.5 -> 4), as int."""
    return F.bround(_col(c), 0).cast("int")


def to_cents(c: Column | str, precision: int = 10) -> Column:
    """Round to two decimals as ``decimal(precision, 2)``; overflow is an error."""
    return _col(c).cast(f"decimal({precision},2)")


def round_half_up(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` decimals as a decimal."""
    return F.round(_col(c).cast("double"), scale).cast(f"decimal({precision},{scale})")


def wall_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end`` on the zone-less wall clock.

    Differencing microseconds of two ``timestamp_ntz`` values never crosses a
    time zone, so daylight-saving changes do not shift the result.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_MINUTE)


def decode(c: Column | str, labels: Mapping[int, str], default: str) -> Column:
    """``CASE c WHEN k THEN label ... ELSE default END``; NULL input gives NULL."""
    c = _col(c)
    out = None
    for code, label in labels.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    out = F.lit(default) if out is None else out.otherwise(F.lit(default))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out)


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` label of a year and month; NULL when either is NULL."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def file_year(c: Column | str, pattern: str = FILE_MONTH_PATTERN) -> Column:
    """Year parsed from a monthly file name; NULL when the name does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit("")).cast("int")


def file_month(c: Column | str, pattern: str = FILE_MONTH_PATTERN) -> Column:
    """Month parsed from a monthly file name; NULL when the name does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 2), F.lit("")).cast("int")
