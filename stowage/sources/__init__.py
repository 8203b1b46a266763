"""Readers for landed files and stored tables, delivery handling and month spines."""

from stowage.sources.deliveries import latest_deliveries, union_drifting
from stowage.sources.files import (
    month_predicates,
    null_tokens_to_null,
    read_csv,
    read_jdbc_months,
    read_parquet,
    read_table,
    table_exists,
    with_row_position,
)
from stowage.sources.monthly import MonthlyRead, read_monthly
from stowage.sources.spine import month_spine, skipped_months

__all__ = [
    "MonthlyRead",
    "read_monthly",
    "latest_deliveries",
    "month_predicates",
    "month_spine",
    "null_tokens_to_null",
    "read_csv",
    "read_jdbc_months",
    "read_parquet",
    "read_table",
    "skipped_months",
    "table_exists",
    "union_drifting",
    "with_row_position",
]
