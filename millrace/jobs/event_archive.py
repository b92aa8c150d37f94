"""Batch jobs that process an archive of raw event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.events import (
    select_invalid_lines,
    select_valid_events,
    parse_event_lines,
)
from millrace.operators.watermarks import WINDOW_MS
from millrace.operators.windows import event_count, aggregate_tumbling_windows


def validate_lines(
    lines: DataFrame, output: str, quarantine: str, strict: bool = False
) -> None:
    """Write valid events to the typed table ``output`` and invalid lines to ``quarantine``."""
    _quarantine_invalid_lines(lines, quarantine, strict).write.parquet(output)


def recount_windows(
    lines: DataFrame,
    output: str,
    quarantine: str,
    size_ms: int = WINDOW_MS,
    strict: bool = False,
) -> None:
    """Write the ``event_count`` per window and key to ``output``, including late events."""
    events = _quarantine_invalid_lines(lines, quarantine, strict)
    aggregate_tumbling_windows(
        events, "event_key", "ts_ms", size_ms, event_count()
    ).write.parquet(output)


def _quarantine_invalid_lines(
    lines: DataFrame, quarantine: str, strict: bool
) -> DataFrame:
    parsed = parse_event_lines(lines, strict)
    select_invalid_lines(parsed).write.parquet(quarantine)
    return select_valid_events(parsed)
