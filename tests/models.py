"""Record-at-a-time reference implementations used to verify the Spark operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import groupby
from typing import NamedTuple

from millrace.operators.rules import KeyedRule


class WindowRun(NamedTuple):
    fired: list[tuple]  # start, end, key, count, firing seq
    late: list[int]  # seq
    pending: list[tuple]  # start, end, key, count


def simulate_windows(
    events: Iterable[tuple],
    size: int,
    offer: Callable[[int, str], int | None],
    moment: Callable[[tuple], int] = lambda event: event[0],
    watermark: float = float("-inf"),
) -> WindowRun:
    """Count (seq, time, key, ...) events per key in tumbling windows.

    Events are batched by ``moment``, and the watermark advances after each batch.
    """
    result, counts = WindowRun([], [], []), Counter()
    for _, batch in groupby(sorted(events, key=moment), moment):
        batch = list(batch)
        for seq, event_time, key, *_ in batch:
            start = event_time - event_time % size
            if start + size - 1 <= watermark:
                result.late.append(seq)
            else:
                counts[start, start + size, key] += 1
        candidate_watermarks = (
            offer(event_time, key) for _, event_time, key, *_ in batch
        )
        watermark = max(
            [watermark, *(value for value in candidate_watermarks if value is not None)]
        )
        for window in [window for window in counts if window[1] - 1 <= watermark]:
            result.fired.append((*window, counts.pop(window), max(batch)[0]))
    result.pending.extend((*window, count) for window, count in counts.items())
    return result


def simulate_rule(
    records: Iterable[tuple], rule: KeyedRule
) -> tuple[list[tuple], list[tuple]]:
    """Apply a rule to (seq, key, ...) records and return the emitted rows and final state per key."""
    emitted, states = [], {}
    for seq, key, *inputs in sorted(records, key=lambda record: record[0]):
        if key is None or None in inputs:
            continue
        state, outputs = rule.step(states.pop(key, rule.default), *inputs)
        emitted.extend((seq, key, *output) for output in outputs)
        if state is not None:
            states[key] = state
    return emitted, [(key, *state) for key, state in states.items()]
