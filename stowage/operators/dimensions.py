"""Insert-only dimensions: distinct natural keys, labels and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import to_int_half_even
from stowage.operators.keys import number_by_key


def distinct_codes(df: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Distinct non-NULL codes of ``code_col``, rounded half to even to int.

    Rounding happens before ``distinct`` so 2.0 and 2 are one member.  The
    distinct is a partial-then-final hash aggregate, so a code held by a
    third of the rows costs one partial count per task.
    """
    return (
        df.select(to_int_half_even(code_col).alias(id_col))
        .where(F.col(id_col).isNotNull())
        .distinct()
    )


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest surrogate key of a dimension or fact, 0 when it is empty."""
    value = dim.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def new_members(
    existing: DataFrame,
    candidates: DataFrame,
    id_col: str,
    key_col: str,
    label: Callable[[Column], Column] | None = None,
    label_col: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Members of ``candidates`` that ``existing`` lacks, keyed above its largest key.

    Existing members and their keys are never touched, so appending the result
    is an insert-if-absent: running it again yields no rows.
    """
    start = max_key(existing, key_col)
    fresh = candidates.select(id_col).join(existing.select(id_col), on=id_col, how="left_anti")
    keyed = number_by_key(fresh, id_col, start, key_col, buckets=buckets)
    cols = [F.col(key_col), F.col(id_col)]
    if label is not None and label_col is not None:
        cols.append(label(F.col(id_col)).alias(label_col))
    return keyed.select(*cols)
