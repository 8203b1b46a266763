"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Give all columns but the ``used`` ones names that no operator uses.

    Returns the renamed table, and its columns in order under their old names.
    """
    held = [c if c in used else f"held_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*held), [F.col(h).alias(c) for h, c in zip(held, docs.columns)]
