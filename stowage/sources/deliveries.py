"""Stacking deliveries of monthly files whose schema drifts, and superseding re-deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from stowage.operators.joins import join_small
from stowage.settings import IN_LIST_LIMIT

_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _wider(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    ta, tb = type(a), type(b)
    if ta in _INTEGRAL_RANK and tb in _INTEGRAL_RANK:
        return a if _INTEGRAL_RANK[ta] >= _INTEGRAL_RANK[tb] else b
    numeric = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return DoubleType()
    raise TypeError(f"cannot reconcile column types {a.simpleString()} and {b.simpleString()}")


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, widening types that drift between them.

    Integers widen to the widest integer, integer against floating point to
    double.  A column missing from a frame is NULL there.  Column order follows
    the first frame, then new columns in order of appearance.  Each frame is
    cast on its own before the union, so no file-level schema merge is needed.
    """
    if not frames:
        raise ValueError("nothing to stack")
    order: list[str] = []
    types: dict[str, DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[field.name] = _wider(types[field.name], field.dataType)
    aligned = []
    for df in frames:
        present = set(df.columns)
        aligned.append(
            df.select(
                *[
                    (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
                    for c in order
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def latest_deliveries(first: DataFrame, later: DataFrame, file_col: str = "delivery_file") -> DataFrame:
    """Rows of the latest delivery of each file.

    ``later`` holds complete re-deliveries: a file name present there supersedes
    every ``first`` row carrying that name.  Re-delivered names number one per
    monthly file.  Up to ``IN_LIST_LIMIT`` of them become an IN-list filter
    that reaches the Parquet scan of ``first``; up to ``BROADCAST_ROW_LIMIT``
    they are broadcast to a left anti join; beyond that the anti join
    shuffles (adaptive execution splits a file holding many rows).

    ``BROADCAST_ROW_LIMIT`` applies through ``join_small``.
    """
    names = later.select(file_col).where(F.col(file_col).isNotNull()).distinct()
    sample = [r[0] for r in names.limit(IN_LIST_LIMIT + 1).collect()]
    if len(sample) <= IN_LIST_LIMIT:
        kept = first.where(F.col(file_col).isNull() | ~F.col(file_col).isin(sample)) if sample else first
    else:
        kept = join_small(first, names, on=file_col, how="left_anti")
    return union_drifting([kept, later])
