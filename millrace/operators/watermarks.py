"""Watermark policies that define how event time advances.

Each event may produce a candidate watermark. The current watermark is the maximum candidate so far,
shared by all keys. A window fires when the watermark reaches its last millisecond, and events that
arrive for it afterward are late.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions.event_time import delayed_watermark, window_number
from millrace.functions.nulls import require_non_null

# Defaults: window size, maximum out-of-orderness, watermark emission interval and marker keys.
WINDOW_MS = 10_000
DELAY_MS = 3_000
TICK_MS = 200
MARKER_KEYS = ("a", "b")

POLICY_NAMES = ("bounded", "periodic", "punctuated")


@dataclass(frozen=True, eq=False)
class WatermarkPolicy:
    """Defines how watermarks derive from event columns. Instantiate directly for a custom policy.

    ``offer`` is an event's candidate watermark in epoch ms, or null if it has none. Candidates take
    effect right after their event or, with ``tick_ms``, at the end of that ``received_at`` interval.
    ``initial_ms`` is the watermark before any event, and ``time`` names the event-time column
    (epoch ms). A job records the ``name`` and resumes only with a policy of the same name.
    """

    offer: Column
    tick_ms: int | None = None
    initial_ms: int | None = None
    time: str = "ts_ms"
    name: str = "custom"

    @property
    def settings(self) -> dict[str, Any]:
        return {"policy": self.name, "tick_ms": self.tick_ms, "time": self.time}

    @property
    def position(self) -> Column:
        """An event's arrival position: its ``seq``, or its tick number if ``tick_ms`` is set."""
        if self.tick_ms is None:
            return require_non_null("seq")
        return window_number(
            F.unix_millis(require_non_null("received_at")), self.tick_ms
        )


def bounded(delay_ms: int = DELAY_MS, time: str = "ts_ms") -> WatermarkPolicy:
    """Allow events to arrive out of order by up to ``delay_ms`` of event time."""
    return WatermarkPolicy(
        _apply_delay(F.col(time), delay_ms), time=time, name=f"bounded {delay_ms}"
    )


def periodic(
    delay_ms: int = DELAY_MS, tick_ms: int = TICK_MS, time: str = "ts_ms"
) -> WatermarkPolicy:
    """Like ``bounded``, but emit the watermark once per tick and start event time at 0."""
    require_at_least(1, tick_ms=tick_ms)
    candidate = _apply_delay(F.col(time), delay_ms)
    return WatermarkPolicy(
        candidate, tick_ms, -delay_ms - 1, time, name=f"periodic {delay_ms}"
    )


def punctuated(
    markers: Iterable[str] = MARKER_KEYS, key: str = "event_key", time: str = "ts_ms"
) -> WatermarkPolicy:
    """Advance the watermark immediately to an event's timestamp, only if its ``key`` is a marker."""
    if markers is None or isinstance(markers, str):
        raise ValueError(f"markers must be a list of keys, not {markers!r}")
    markers = sorted(set(markers) - {None})
    candidate = F.when(F.col(key).isin(markers), F.col(time))
    return WatermarkPolicy(candidate, time=time, name=f"punctuated {key} {markers}")


def capped_by_arrival(delay_ms: int = DELAY_MS, time: str = "ts_ms") -> WatermarkPolicy:
    """Like ``bounded``, but capped by arrival time so clock skew cannot close windows early."""
    candidate = _apply_delay(F.least(time, F.unix_millis("received_at")), delay_ms)
    return WatermarkPolicy(candidate, time=time, name=f"capped by arrival {delay_ms}")


def build_named_policy(
    name: str,
    delay_ms: int = DELAY_MS,
    tick_ms: int = TICK_MS,
    markers: Iterable[str] = MARKER_KEYS,
) -> WatermarkPolicy:
    """Build a policy by name, ignoring arguments that do not apply to it."""
    if name == "bounded":
        return bounded(delay_ms)
    if name == "periodic":
        return periodic(delay_ms, tick_ms)
    if name == "punctuated":
        return punctuated(markers)
    raise ValueError(f"unknown watermark policy {name!r}")


def _apply_delay(time_ms: Column, delay_ms: int) -> Column:
    require_at_least(0, delay_ms=delay_ms)
    return delayed_watermark(time_ms, delay_ms)
