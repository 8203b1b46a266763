"""Column expressions: casts, rounding, durations, labels and file lineage."""

from stowage.functions.columns import (
    decode,
    file_month,
    file_year,
    month_label,
    nan_to_null,
    round_half_up,
    to_cents,
    to_int_half_even,
    wall_minutes,
)

__all__ = [
    "decode",
    "file_month",
    "file_year",
    "month_label",
    "nan_to_null",
    "round_half_up",
    "to_cents",
    "to_int_half_even",
    "wall_minutes",
]
