"""Column expressions shared by the operators; all are built-in Spark functions."""

from labtally.functions.columns import (
    as_money,
    display_percent,
    is_true,
    month_start,
    non_blank,
    one_minus,
    ratio,
    trimmed,
)

__all__ = ["as_money", "display_percent", "is_true", "month_start", "non_blank", "one_minus", "ratio", "trimmed"]
