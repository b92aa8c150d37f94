"""Tumbling event-time windows over a complete table, where no event is late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions.event_time import window_bounds, window_number, window_start
from millrace.functions.sketches import hll_sketch

WINDOW_COL = "window_no"
# Default grouping keys for window aggregations.
KEY_COLS = ("event_key",)


def event_count() -> Column:
    return F.count("*").alias("event_count")


def with_window_bounds(df: DataFrame, size_ms: int) -> DataFrame:
    """Replace the window number with leading ``window_start_ms`` and ``window_end_ms`` columns."""
    other_cols = [name for name in df.columns if name != WINDOW_COL]
    return df.select(*window_bounds(F.col(WINDOW_COL), size_ms), *other_cols)


def aggregate_tumbling_windows(
    events: DataFrame,
    key: Column | str,
    time_ms: Column | str,
    size_ms: int,
    *aggregates: Column,
) -> DataFrame:
    """Group by window and key, returning the window bounds, the key and ``aggregates``."""
    aggregated_df = events.groupBy(_window_number_column(time_ms, size_ms), key).agg(
        *aggregates
    )
    return with_window_bounds(aggregated_df, size_ms)


def estimate_keys_per_window(events: DataFrame, size_ms: int) -> DataFrame:
    """Return the exact ``event_count`` and approximate ``distinct_keys`` for each window."""
    distinct_keys = F.hll_sketch_estimate(hll_sketch(F.col("event_key")))
    return (
        events.groupBy(_window_number_column("ts_ms", size_ms))
        .agg(event_count(), distinct_keys.alias("distinct_keys"))
        .select(window_start_column(size_ms), "event_count", "distinct_keys")
    )


def window_start_column(size_ms: int) -> Column:
    """Derive the ``window_start_ms`` column from the window number."""
    return window_start(F.col(WINDOW_COL), size_ms).alias("window_start_ms")


def _window_number_column(time_ms: Column | str, size_ms: int) -> Column:
    require_at_least(1, size_ms=size_ms)
    time_col = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return window_number(time_col, size_ms).alias(WINDOW_COL)
