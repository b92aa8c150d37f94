"""Tumbling-window arithmetic on epoch milliseconds.

Window ``n`` is ``[n * size, (n + 1) * size)``, including for negative ``n``. Operators work with
window indices and compute bounds only for results, so an outlier timestamp at the 64-bit limit
does not overflow intermediate values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.integers import floor_div


def window_number(time_ms: Column, size_ms: Column | int) -> Column:
    """Return the index of the window containing ``time_ms``."""
    return floor_div(time_ms, size_ms)


def delayed_watermark(time_ms: Column, delay_ms: Column | int) -> Column:
    """Return the watermark ``time_ms - delay_ms - 1``, or null on overflow."""
    return F.try_add(time_ms, F.lit(-delay_ms - 1))


def last_closed_window(watermark_ms: Column, size_ms: Column | int) -> Column:
    """Return the index of the latest window whose last millisecond the watermark has reached."""
    is_open = F.pmod(watermark_ms, F.lit(size_ms)) < size_ms - 1
    return window_number(watermark_ms, size_ms) - is_open.cast("long")


def window_start(window_index: Column, size_ms: int) -> Column:
    """The first millisecond of a window. One beyond 64 bits fails the job."""
    overflow = F.raise_error("overflow: a window bound is beyond 64 bits")
    return F.coalesce(F.try_multiply(window_index, F.lit(size_ms)), overflow)


def window_bounds(window_index: Column, size_ms: int) -> list[Column]:
    """Return the ``window_start_ms`` and ``window_end_ms`` columns."""
    return [
        window_start(window_index, size_ms).alias("window_start_ms"),
        window_start(F.try_add(window_index, F.lit(1)), size_ms).alias("window_end_ms"),
    ]
