"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnwise.functions.columns import (
    finite_or_null,
    month_index,
    months_between_whole,
    not_excluded,
    round_whole,
    safe_ratio,
    snake_case,
)

__all__ = [
    "finite_or_null",
    "month_index",
    "months_between_whole",
    "not_excluded",
    "round_whole",
    "safe_ratio",
    "snake_case",
]
