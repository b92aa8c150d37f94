"""Tests for streaming windows: micro-batch boundaries, restarts, end of input and pending state."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators.firing import count_fired_windows
from millrace.operators.watermark_reports import trace_watermarks
from millrace.operators.watermarks import bounded, periodic, punctuated
from millrace.sinks.batches import read_output
from millrace.sources.tables import SCHEMAS
from millrace.streaming.batch_watermark import window_counts_job, window_words_job
from millrace.streaming.event_windows import (
    EventWindows,
    MergedEventWindows,
    read_pending_windows,
)
from millrace.streaming.trace import trace_job
from millrace.streaming.window_jobs import (
    event_windows_job,
    line_windows_job,
    rollup_job,
)
from tests.support import (
    EVENTS_SCHEMA,
    RECEIVED_EVENTS_SCHEMA,
    StreamInputDir,
    from_epoch_ms,
    to_multiset,
    delete_last_commit,
    table,
)

LINES_SCHEMA = "seq bigint, line string"


def test_watermark_applies_within_and_across_batches(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    late_path = str(tmp_path / "late")
    job = event_windows_job(
        input_dir.stream, EventWindows(10, bounded(3)), output, checkpoint, late_path
    )

    input_dir.feed(job, [(0, -5, "a"), (1, 10, "a"), (2, -4, "x"), (3, 22, "a")])
    assert to_multiset(read_output(spark, output)) == to_multiset([(-10, 0, "a", 1)])

    input_dir.feed(job, [(4, 11, "a"), (5, 23, "a"), (6, 12, "x"), (7, 5, "y")])
    delete_last_commit(checkpoint)
    job.drain()
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(-10, 0, "a", 1), (10, 20, "a", 2)]
    )
    assert to_multiset(read_output(spark, late_path).select("seq")) == to_multiset(
        [(2,), (6,), (7,)]
    )
    assert to_multiset(read_pending_windows(spark, checkpoint)) == to_multiset(
        [(20, 30, "a", 2)]
    )


def test_periodic_tick_spans_batches_and_closes_at_end_of_input(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, RECEIVED_EVENTS_SCHEMA)
    job = event_windows_job(
        input_dir.stream, EventWindows(10, periodic(3, 200)), output, checkpoint
    )

    input_dir.feed(
        job,
        [(0, 1, "a", from_epoch_ms(0)), (1, 13, "a", from_epoch_ms(10))],
        [],
        [(2, 2, "a", from_epoch_ms(20))],
    )
    assert read_output(spark, output).isEmpty()

    input_dir.feed(
        job,
        [
            (3, 3, "a", from_epoch_ms(199)),
            (4, 4, "late", from_epoch_ms(200)),
            (5, 23, "a", from_epoch_ms(201)),
        ],
    )
    assert to_multiset(read_output(spark, output)) == to_multiset([(0, 10, "a", 3)])

    job.finish()
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(0, 10, "a", 3), (10, 20, "a", 1)]
    )
    assert to_multiset(read_pending_windows(spark, checkpoint)) == to_multiset(
        [(20, 30, "a", 1)]
    )


@pytest.fixture(params=[0, 1])
def random_deliveries(request) -> list[list[tuple]]:
    """Return out-of-order events, several per 5 ms tick, split into batches at random offsets."""
    rng = Random(request.param)
    rows = [
        (n, n - rng.randrange(25), rng.choice("ab"), from_epoch_ms(n))
        for n in range(80)
    ]
    boundaries = [0, *sorted(rng.choices(range(80), k=3)), 80]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def test_streaming_windows_match_batch_result_for_random_splits(
    spark, tmp_path, output, checkpoint, random_deliveries
):
    input_dir = StreamInputDir(spark, tmp_path, RECEIVED_EVENTS_SCHEMA)
    policy = periodic(2, 5)
    job = event_windows_job(
        input_dir.stream, EventWindows(7, policy), output, checkpoint
    )
    input_dir.feed(job, *random_deliveries)
    job.finish()
    events_df = spark.read.parquet(str(input_dir.folder))
    expected_df = count_fired_windows(events_df, 7, policy).drop("fire_seq")
    assert to_multiset(read_output(spark, output)) == to_multiset(expected_df)


def test_streaming_trace_matches_batch_result_for_random_splits(
    spark, tmp_path, output, checkpoint, random_deliveries
):
    input_dir = StreamInputDir(spark, tmp_path, RECEIVED_EVENTS_SCHEMA)
    policy = periodic(2, 5)
    input_dir.feed(
        trace_job(input_dir.stream, policy, output, checkpoint), *random_deliveries
    )
    expected_df = trace_watermarks(
        spark.read.parquet(str(input_dir.folder)), {"watermark_ms": policy}
    )
    assert to_multiset(read_output(spark, output)) == to_multiset(expected_df)


def test_flushes_pending_windows_only_at_end_of_input(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    windows = EventWindows(10, bounded(3), flush=True)
    job = event_windows_job(input_dir.stream, windows, output, checkpoint)
    input_dir.feed(job, [(0, 1, "a"), (1, 13, "b")])
    job.drain()
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(0, 10, "a", 1, False)]
    )

    job.finish()
    job.finish()
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(0, 10, "a", 1, False), (10, 20, "b", 1, True)]
    )
    assert read_pending_windows(spark, checkpoint).isEmpty()
    with pytest.raises(RuntimeError, match="has been finished"):
        job.drain()


def test_malformed_line_fails_strict_job_and_is_quarantined_on_lenient_restart(
    spark, tmp_path, output, quarantine, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, LINES_SCHEMA)
    windows = EventWindows(10, bounded(3))
    input_dir.add([(0, "1 a"), (1, "99"), (2, "13 a")])
    with pytest.raises(
        StreamingQueryException, match="bad event line at seq 1: no_key"
    ):
        line_windows_job(
            input_dir.stream, windows, output, quarantine, checkpoint, strict=True
        ).drain()

    line_windows_job(input_dir.stream, windows, output, quarantine, checkpoint).drain()
    assert to_multiset(read_output(spark, output)) == to_multiset([(0, 10, "a", 1)])
    assert to_multiset(read_output(spark, quarantine)) == to_multiset(
        [(1, "no_key", "99")]
    )


def test_rollup_emits_period_when_empty_last_window_fires(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    periods_path = str(tmp_path / "periods")
    job = rollup_job(
        input_dir.stream,
        EventWindows(10, bounded(0)),
        3,
        output,
        periods_path,
        checkpoint,
    )
    input_dir.feed(job, [(0, -30, "a"), (1, -29, "a"), (2, -15, "a")])
    assert to_multiset(read_output(spark, output)) == to_multiset([(-30, -20, "a", 2)])
    assert read_output(spark, periods_path).isEmpty()

    input_dir.feed(job, [(3, -28, "a"), (4, 0, "b")])
    assert to_multiset(read_output(spark, periods_path)) == to_multiset(
        [(-30, "a", 3, 2)]
    )


def test_batch_watermark_accepts_negative_times_and_out_of_order_events_within_batch(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    job = window_counts_job(input_dir.stream, "event_key", 7, 3, output, checkpoint)
    input_dir.feed(
        job, [(0, -(10**18), "z"), (1, -14, "a"), (2, -4, "a"), (3, -8, "a")]
    )
    input_dir.feed(job, [(4, -9, "a")])
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(-(10**18) - 6, -(10**18) + 1, "z", 1), (-14, -7, "a", 2)]
    )


def test_lines_without_words_fire_word_windows_and_evict_their_state(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, SCHEMAS["line_feed"])
    job = window_words_job(input_dir.stream, 10, 3, output, checkpoint)
    input_dir.feed(
        job, [(0, from_epoch_ms(9.999), "A a"), (1, from_epoch_ms(12.999), "b")]
    )
    assert read_output(spark, output).isEmpty()

    input_dir.feed(job, [(2, from_epoch_ms(13), None)])
    assert to_multiset(read_output(spark, output)) == to_multiset([(0, 10, "a", 2)])
    assert to_multiset(
        read_pending_windows(spark, checkpoint).select("word")
    ) == to_multiset([("b",)])


def test_batch_watermark_supports_nanosecond_timestamps(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    start_ns = 17 * 10**17
    job = window_counts_job(
        input_dir.stream, "event_key", 10_000, 3_000, output, checkpoint
    )
    input_dir.feed(job, [(0, start_ns, "a"), (1, start_ns + 10**9, "a")])
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(start_ns, start_ns + 10_000, "a", 1)]
    )


def test_skips_empty_output_partitions_after_first_batch(
    spark, tmp_path, output, quarantine, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, LINES_SCHEMA)
    windows = EventWindows(10, bounded(3))
    job = line_windows_job(input_dir.stream, windows, output, quarantine, checkpoint)
    input_dir.feed(job, [(0, "4 a")], [(1, "5 a")], [(2, "13 a")])
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "batch=0",
        "batch=2",
    ]
    assert [path.name for path in Path(quarantine).iterdir()] == ["batch=0"]


def test_stream_bootstraps_from_archive_once_with_custom_columns(
    spark, tmp_path, output, checkpoint
):
    schema = "seq bigint, clicked bigint, shop string, till int"
    rows = [
        (0, 1, "x", 1),
        (1, 12, "y", None),
        (2, 9, "hq", 1),
        (3, 2, "x", 1),
        (4, 13, "y", None),
    ]
    rows.append((5, 20, "hq", 1))
    policy = punctuated(["hq"], key="shop", time="clicked")
    keys = ["shop", "till"]
    input_dir = StreamInputDir(spark, tmp_path, schema)
    windows = EventWindows(10, policy, keys=keys)
    unreadable_df = table(spark, rows, schema).filter(
        "raise_error('read again') IS NULL"
    )
    for archive_df, live_rows in (
        (table(spark, rows[:3], schema), rows[3:5]),
        (unreadable_df, rows[5:]),
    ):
        job = event_windows_job(
            input_dir.stream, windows, output, checkpoint, archive=archive_df
        )
        input_dir.feed(job, live_rows)

    expected = to_multiset(
        [(0, 10, "x", 1, 1), (0, 10, "hq", 1, 1), (10, 20, "y", None, 2)]
    )
    assert to_multiset(read_output(spark, output)) == expected
    replayed_df = count_fired_windows(table(spark, rows, schema), 10, policy, keys)
    assert to_multiset(replayed_df.drop("fire_seq")) == expected


def test_merged_windows_fire_on_minimum_watermark_of_configured_inputs(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, f"{EVENTS_SCHEMA}, origin string")
    windows = MergedEventWindows(
        10, bounded(0), "origin", ["east", "west"], fire_seq=True
    )
    job = event_windows_job(input_dir.stream, windows, output, checkpoint)
    input_dir.feed(
        job, [(0, 1, "a", "east"), (1, 50, "a", "east"), (2, 2, "a", "east")]
    )
    assert read_output(spark, output).isEmpty()

    input_dir.feed(job, [(3, 10, "a", "west"), (4, 3, "a", "west")])
    assert to_multiset(read_output(spark, output)) == to_multiset([(0, 10, "a", 2, 3)])
    with pytest.raises(StreamingQueryException, match="none of the inputs"):
        input_dir.feed(job, [(5, 99, "a", "north")])
