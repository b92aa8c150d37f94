"""Tests for event-time windows and watermarks on batch data."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.integers import LONG_MAX, LONG_MIN
from millrace.operators import firing
from millrace.operators.delay_tuning import compare_settings
from millrace.operators.watermark_reports import trace_watermarks
from millrace.operators.watermarks import WatermarkPolicy, bounded, periodic, punctuated
from millrace.operators.windows import event_count, aggregate_tumbling_windows
from millrace.sources.tables import SCHEMAS
from tests.models import simulate_windows
from tests.support import (
    EVENTS_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
    from_epoch_ms,
    to_multiset,
    numbered,
    table,
)


def create_events_from_text(spark, text):
    """Create events from comma-separated "time key" pairs, one per processing-time tick."""
    pairs = (entry.split() for entry in text.split(","))
    rows = [
        (seq, int(time), key, from_epoch_ms(seq * 1000))
        for seq, (time, key) in enumerate(pairs)
    ]
    return table(spark, rows, RECEIVED_EVENTS_SCHEMA)


@pytest.mark.parametrize("policy", [bounded, periodic])
def test_window_fires_exactly_three_seconds_after_window_end(spark, policy):
    events_df = create_events_from_text(
        spark, "10000 a, 11000 a, 15000 a, 16000 b, 20000 b, 14000 b, 22999 a, 23000 a"
    )
    assert to_multiset(
        firing.count_fired_windows(events_df, 10_000, policy())
    ) == to_multiset([(10000, 20000, "a", 3, 7), (10000, 20000, "b", 2, 7)])


def test_punctuated_windows_fire_only_on_markers_and_count_them(spark):
    events_df = create_events_from_text(
        spark, "10000 a, 19999 b, 20000 a, 25000 b, 30000 b, 31000 b, 39999 c, 40000 a"
    )
    assert to_multiset(
        firing.count_fired_windows(events_df, 10_000, punctuated())
    ) == to_multiset(
        [
            (10000, 20000, "a", 1, 1),
            (10000, 20000, "b", 1, 1),
            (20000, 30000, "a", 1, 4),
            (20000, 30000, "b", 1, 4),
            (30000, 40000, "b", 2, 7),
            (30000, 40000, "c", 1, 7),
        ]
    )


def test_event_is_late_only_after_window_fires(spark):
    events_df = create_events_from_text(
        spark, "10000 a, 23000 a, 12000 x, 3000 y, 29000 a, 21000 w, 40000 a"
    )
    late_df = firing.select_late_events(
        firing.replay_events(events_df, 10_000, bounded()), 10_000
    )
    assert to_multiset(late_df) == to_multiset(
        [(2, "x", 12000, 10000, 1), (3, "y", 3000, 0, 1)]
    )


def test_trace_reports_watermark_for_each_policy(spark):
    events_df = create_events_from_text(spark, "10000 c, 23000 a, 12000 b, 30000 c")
    policies = {
        "bounded": bounded(),
        "punctuated": punctuated(),
        "periodic": periodic(),
    }
    assert to_multiset(
        trace_watermarks(events_df, policies).select("seq", *policies)
    ) == to_multiset(
        [
            (0, 6999, None, -3001),
            (1, 19999, 23000, 6999),
            (2, 19999, 23000, 19999),
            (3, 26999, 23000, 19999),
        ]
    )


@pytest.mark.parametrize("name", ["bounded", "periodic", "punctuated", "custom"])
@given(
    moves=st.lists(
        st.tuples(st.integers(-12, 6), st.sampled_from("aabc"), st.integers(-2, 2)),
        min_size=25,
    ),
    size=st.integers(1, 7),
    delay=st.integers(0, 4),
)
def test_replay_matches_sequential_model(crowded, name, moves, size, delay):
    rows = [
        (n, 2 * n - 20 + offset, key, n + jitter)
        for n, (offset, key, jitter) in enumerate(moves)
    ]
    policy, model_kwargs = {
        "bounded": (bounded(delay), dict(offer=lambda time, _: time - delay - 1)),
        "periodic": (
            periodic(delay, tick_ms=3),
            dict(
                offer=lambda time, _: time - delay - 1,
                moment=lambda event: event[3] // 3,
                watermark=-delay - 1,
            ),
        ),
        "punctuated": (
            punctuated(["b"]),
            dict(offer=lambda time, key: time if key == "b" else None),
        ),
        "custom": (
            WatermarkPolicy(F.when(F.col("ts_ms") % 2 == 0, F.col("ts_ms") + 3)),
            dict(offer=lambda time, _: None if time % 2 else time + 3),
        ),
    }[name]
    events_df = table(
        crowded,
        [(*row[:3], from_epoch_ms(row[3])) for row in rows],
        RECEIVED_EVENTS_SCHEMA,
    )
    expected = simulate_windows(rows, size, **model_kwargs)
    assert to_multiset(
        firing.count_fired_windows(events_df, size, policy)
    ) == to_multiset(expected.fired)


def test_idle_input_keeps_windows_open(any_session):
    rows = [
        (1, "a", 1),
        (50, "a", 1),
        (2, "a", 2),
        (13, "a", 2),
        (3, "a", 1),
        (90, "a", 1),
    ]
    events_df = table(any_session, numbered(rows), f"{EVENTS_SCHEMA}, feed int")
    policy = bounded(3)
    replayed = firing.replay_merged_inputs(events_df, 10, policy, "feed")
    assert to_multiset(firing.fired_counts(replayed, 10, policy)) == to_multiset(
        [(0, 10, "a", 2, 3)]
    )


@pytest.mark.parametrize("policy", [bounded, periodic, punctuated])
def test_int64_limit_timestamps_in_unreported_windows_do_not_overflow(spark, policy):
    events_df = create_events_from_text(spark, f"5 a, {LONG_MIN} a, {LONG_MAX} a, 7 a")
    assert to_multiset(
        firing.count_fired_windows(events_df, 10_000, policy())
    ) == to_multiset([(0, 10000, "a", 1, 2)])


@pytest.mark.parametrize("time", [LONG_MIN, LONG_MAX])
def test_reported_window_bound_raises_on_int64_overflow(spark, time):
    events_df = create_events_from_text(spark, f"{time} a")
    with pytest.raises(Exception, match="beyond 64 bits"):
        aggregate_tumbling_windows(
            events_df, "event_key", "ts_ms", 10_000, event_count()
        ).collect()


def test_compares_all_settings_across_multiple_passes(spark):
    events_df = create_events_from_text(spark, "0 a, 49 a, 1 a")
    settings = [(delay, "bounded", 10, delay, None, None) for delay in range(-1, 70)]
    comparison_df = compare_settings(
        events_df, table(spark, settings, SCHEMAS["window_settings"])
    )
    assert to_multiset(comparison_df) == to_multiset(
        [(-1, False, None, None, None)]
        + [(delay, True, 1, 1, 1) for delay in range(40)]
        + [(delay, True, 0, 0, 3) for delay in range(40, 70)]
    )


def test_tumbling_windows_accept_custom_key_time_size_and_aggregate(spark):
    events_df = create_events_from_text(spark, "-1 a, 0 A, 2 a, 3 a")
    result_df = aggregate_tumbling_windows(
        events_df, F.lower("event_key"), F.col("ts_ms") * 2, 5, F.max("seq")
    )
    assert to_multiset(result_df) == to_multiset(
        [(-5, 0, "a", 0), (0, 5, "a", 2), (5, 10, "a", 3)]
    )


def test_rejects_invalid_settings(spark):
    events_df = create_events_from_text(spark, "1 a")
    for invalid_call in (
        lambda: bounded(-1),
        lambda: periodic(tick_ms=0),
        lambda: punctuated("ab"),
        lambda: firing.count_fired_windows(events_df, 0, bounded()),
        lambda: aggregate_tumbling_windows(
            events_df, "event_key", "ts_ms", 0, event_count()
        ),
    ):
        with pytest.raises(ValueError):
            invalid_call()
