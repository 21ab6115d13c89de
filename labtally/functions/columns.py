"""Small column helpers.

They stay inside Spark's built-in expressions so every plan keeps whole-stage
code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def non_blank(c: ColumnOrName) -> Column:
    """True when the text is not NULL and not empty after trimming spaces.

    NULL input gives false, so the result is safe inside counts and flags.
    """
    return F.coalesce(trimmed(c) != F.lit(""), F.lit(False))


def is_true(c: ColumnOrName) -> Column:
    """A nullable flag read as a plain boolean: NULL counts as false."""
    return F.coalesce(_col(c), F.lit(False))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Numerator over denominator as a double; NULL when either is NULL or the
    denominator is zero.  Sums are exact before this single division."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def one_minus(c: Column) -> Column:
    return F.lit(1.0) - c


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(_col(c), "month")


def display_percent(c: ColumnOrName, digits: int = 1) -> Column:
    """A ratio as a percentage for display, rounded once (half up) from the
    unrounded value; 13,733 of 14,791 shows as 92.8, never 92.9."""
    return F.round(_col(c) * F.lit(100.0), digits)


def as_money(c: ColumnOrName, precision: int = 28) -> Column:
    """Cast a summed amount back to a fixed two-decimal money type."""
    return _col(c).cast(f"decimal({precision},2)")
