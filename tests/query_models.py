"""Record-by-record reference implementations of the built-in queries, without Spark or SQL."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.models import WindowRun, simulate_windows
from tests.support import from_epoch_ms

WINDOW_SIZE_MS = 10_000


def read_rows(
    data_dir: Path, table_name: str, order_by: str = "seq"
) -> list[SimpleNamespace]:
    rows = (
        pq.read_table(data_dir / f"{table_name}.parquet").sort_by(order_by).to_pylist()
    )
    return [SimpleNamespace(**row) for row in rows]


def parse_event(line: str | None) -> tuple[int, str] | None:
    raw_ts, *rest = (line or "").rstrip(" ").split(" ")
    is_valid = (
        rest and re.fullmatch("[+-]?[0-9]+", raw_ts) and -(2**63) <= int(raw_ts) < 2**63
    )
    return (int(raw_ts), rest[0]) if is_valid else None


def _read_events(data_dir: Path) -> list[SimpleNamespace]:
    rows = read_rows(data_dir, "timed_events")
    events = [row for row in rows if None not in (row.ts_ms, row.event_key)]
    for event in events:
        event.start = event.ts_ms - event.ts_ms % WINDOW_SIZE_MS
        event.received_ms = (event.received_at - from_epoch_ms(0)) // timedelta(
            milliseconds=1
        )
    return events


def _simulate_bounded_windows(
    events: list[SimpleNamespace], delay_ms: int = 3_000
) -> WindowRun:
    records = [(event.seq, event.ts_ms, event.event_key) for event in events]
    return simulate_windows(
        records, WINDOW_SIZE_MS, lambda ts_ms, _: ts_ms - delay_ms - 1
    )


def window_firings(data_dir):
    events = _read_events(data_dir)
    late_seqs = set(_simulate_bounded_windows(events).late)
    for start in {event.start for event in events}:
        trigger = next(
            (event for event in events if event.ts_ms >= start + 13_000), None
        )
        late_flags = [
            event.seq in late_seqs for event in events if event.start == start
        ]
        wait_ms = trigger and trigger.received_ms - start - WINDOW_SIZE_MS
        yield start, trigger and trigger.seq, wait_ms, late_flags.count(
            False
        ), late_flags.count(True)


def watermark_progress(data_dir):
    stats_by_minute = defaultdict(lambda: [0] * 5)
    watermarks = [None, None]
    for event in _read_events(data_dir):
        stats = stats_by_minute[event.received_ms - event.received_ms % 60_000]
        stats[0] += 1
        candidates = [
            event.ts_ms - 3_001,
            event.ts_ms if event.event_key in ("a", "b") else None,
        ]
        for i, candidate in enumerate(candidates):
            if candidate is not None and (
                watermarks[i] is None or candidate > watermarks[i]
            ):
                watermarks[i] = candidate
                stats[1 + i] += 1
        stats[3:] = watermarks
    return [(minute, *stats) for minute, stats in stats_by_minute.items()]


def open_window_counters(data_dir):
    counters, max_ts_ms = set(), float("-inf")
    for event in _read_events(data_dir):
        if max_ts_ms < event.start + 13_000:
            counters.add((event.start, event.event_key))
        max_ts_ms = max(max_ts_ms, event.ts_ms)
        if closed := {
            counter for counter in counters if counter[0] + 13_000 <= max_ts_ms
        }:
            yield event.seq, len(counters), len(closed)
            counters -= closed


def sender_loss_report(data_dir):
    lines = [(row, parse_event(row.line)) for row in read_rows(data_dir, "event_lines")]
    valid_events = [(row.seq, *event) for row, event in lines if event]
    simulation = simulate_windows(
        valid_events, WINDOW_SIZE_MS, lambda ts_ms, _: ts_ms - 3_001
    )
    pending = {window[0] // WINDOW_SIZE_MS for window in simulation.pending}
    senders = defaultdict(Counter)
    for row, event in lines:
        if event is None or row.seq in simulation.late:
            senders[row.sender_id]["late" if event else "bad"] += 1
        else:
            senders[row.sender_id][
                "pending" if event[0] // WINDOW_SIZE_MS in pending else "fired"
            ] += 1
    for sender, counts in senders.items():
        yield sender, counts.total(), counts["bad"], counts["late"], counts[
            "fired"
        ], counts["pending"]


def smallest_safe_delay(data_dir):
    events = _read_events(data_dir)

    def count_late(delay_ms):
        count, max_ts_ms = 0, float("-inf")
        for event in events:
            count += max_ts_ms >= event.start + WINDOW_SIZE_MS + delay_ms
            max_ts_ms = max(max_ts_ms, event.ts_ms)
        return count

    for target in (50, 20, 10, 5, 2):
        delay_ms = bisect_left(
            range(2**62), -target * len(events), key=lambda ms: -1000 * count_late(ms)
        )
        yield target, delay_ms, count_late(delay_ms)


def custom_watermark_windows(data_dir):
    counts, watermark = Counter(), float("-inf")
    for event in _read_events(data_dir):
        if watermark < event.start + WINDOW_SIZE_MS - 1:
            counts[event.start, event.start + WINDOW_SIZE_MS, event.event_key] += 1
        watermark = max(watermark, min(event.ts_ms, event.received_ms) - 3_001)
        for window in [window for window in counts if window[1] - 1 <= watermark]:
            yield *window, counts.pop(window), event.seq


def stream_window_top_keys(data_dir):
    ranks = Counter()
    fired = sorted(
        _simulate_bounded_windows(_read_events(data_dir)).fired,
        key=lambda row: (-row[3], row[2]),
    )
    for start, _, key, count, _ in fired:
        ranks[start] += 1
        if ranks[start] <= 3:
            yield start, ranks[start], key, count


def stream_window_running_totals(data_dir):
    totals = Counter()
    for start, _, key, count, _ in sorted(
        _simulate_bounded_windows(_read_events(data_dir)).fired
    ):
        totals[key] += count
        yield start, key, count, totals[key]


def stream_window_sums(data_dir):
    events = _read_events(data_dir)
    amounts = defaultdict(list)
    simulation = _simulate_bounded_windows(events)
    for event in events:
        if event.seq not in simulation.late and event.amount is not None:
            amounts[event.start, event.event_key].append(event.amount)
    for start, end, key, _, _ in simulation.fired:
        values = amounts[start, key]
        yield start, end, key, sum(values) if values else None, max(
            values, default=None
        )


def stream_average_buffered(data_dir):
    pending = {}
    buffers = defaultdict(list)
    flush_counts = Counter()
    for row in read_rows(data_dir, "readings"):
        if None in (row.key_id, row.amount):
            continue
        if row.key_id not in pending:
            pending[row.key_id] = row.amount
            continue
        lane = row.key_id % 64
        average = int(Fraction(pending.pop(row.key_id) + row.amount, 2))
        buffers[lane].append((row.seq, row.key_id, average, lane, flush_counts[lane]))
        if len(buffers[lane]) == 2:
            yield from buffers.pop(lane)
            flush_counts[lane] += 1


def checkpoint_resume(data_dir):
    totals = {}
    for row in read_rows(data_dir, "sink_records"):
        if None not in (row.record_key, row.amount):
            count, total, _ = totals.get(row.record_key, (0, 0, None))
            totals[row.record_key] = (count + 1, total + row.amount, row.seq)
    return [(key, *aggregates) for key, aggregates in totals.items()]


def stream_counter_rescale(data_dir):
    runs = read_rows(data_dir, "counter_runs", "run_id")
    offsets = Counter()
    for run in runs:
        phase = (run.run_id - runs[0].run_id) // (
            (runs[-1].run_id - runs[0].run_id) // 3 + 1
        )
        for _ in range(run.emitted or 0):
            yield run.lane_id, offsets[run.lane_id], phase + 1
            offsets[run.lane_id] += 1


REFERENCE_MODELS = {
    model.__name__: model
    for model in (
        window_firings,
        watermark_progress,
        open_window_counters,
        sender_loss_report,
        smallest_safe_delay,
        custom_watermark_windows,
        stream_window_top_keys,
        stream_window_running_totals,
        stream_window_sums,
        stream_average_buffered,
        checkpoint_resume,
        stream_counter_rescale,
    )
}
