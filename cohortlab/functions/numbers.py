"""Numeric helpers with well-defined edge-case behaviour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    replace,
    rint,
    try_divide,
    when,
)

ZERO_TOLERANCE = 1e-9


def format_two_decimals(value: Column) -> Column:
    """Format to two decimals, rounding the double's exact value half to even (2.675 gives 2.67)."""
    return replace(format_number(value, 2), lit(","), lit(""))


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals using half-even rounding."""
    return rint(value * 100) / 100


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def to_sql_double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"
