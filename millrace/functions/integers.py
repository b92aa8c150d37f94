"""Integer arithmetic that is exact over the whole 64-bit range, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide, rounding toward zero: -9 divided by 2 is -4."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity: -9 divided by 2 is -5."""
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def saturating_subtract(left: Column, right: Column) -> Column:
    """Return ``left - right``, clamped to the 64-bit range."""
    limit = F.when(left > right, LONG_MAX).when(left < right, LONG_MIN)
    return F.coalesce(F.try_subtract(left, right), limit)


def widen(value: Column) -> Column:
    """Cast a 64-bit value to ``decimal(38,0)`` so that sums do not overflow."""
    return value.cast("decimal(38,0)")


def narrow(value: Column) -> Column:
    """Cast a widened value back to ``bigint``. Fails the job on overflow."""
    overflow = F.raise_error("overflow: a sum is beyond 64 bits")
    return F.coalesce(value.try_cast("long"), F.when(value.isNotNull(), overflow))


def exact_sum(value: Column) -> Column:
    """Sum a column, failing only if the final total overflows 64 bits, not a partial sum."""
    return narrow(F.sum(widen(value)))


def parse_long(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a long; return null unless it fully matches ``pattern`` and fits 64 bits.

    A plain cast would also accept surrounding whitespace.
    """
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("long"))
