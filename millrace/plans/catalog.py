"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    event_streams,
    event_time,
    state,
    state_streams,
    text,
    text_streams,
    watermark_reports,
)

_QUERY_MODULES = (
    text,
    text_streams,
    event_time,
    watermark_reports,
    event_streams,
    state,
    state_streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if not name.startswith("_")
    and getattr(member, "__module__", None) == module.__name__
}
