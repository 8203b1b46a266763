"""Joins against small tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.settings import BROADCAST_ROW_LIMIT


def broadcast_if_small(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint when it counts at most ``row_limit`` rows.

    Past the limit no hint is given and the planner picks a shuffle join.
    """
    n = small.limit(row_limit + 1).count()
    return F.broadcast(small) if n <= row_limit else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting it."""
    return big.join(broadcast_if_small(small, row_limit), on=on, how=how)
