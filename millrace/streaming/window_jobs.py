"""Streaming jobs that emit each event-time window once, and aggregations over fired windows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions.event_time import window_start
from millrace.functions.integers import floor_div
from millrace.operators.aggregate import top_n_per_group
from millrace.operators.events import (
    OK,
    select_invalid_lines,
    select_valid_events,
    parse_event_lines,
)
from millrace.operators.windows import (
    WINDOW_COL,
    window_start_column,
    with_window_bounds,
)
from millrace.sources.files import read_output_stream
from millrace.streaming.event_windows import WindowBatchResult, EventWindows
from millrace.streaming.feedback import FeedbackChannel
from millrace.streaming.job import BatchwiseJob, JobChain
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.running_totals import running_sum_job

_WAKE_UP_COL = "_wake_up"


def line_windows_job(
    lines: DataFrame,
    windows: EventWindows,
    output: str,
    quarantine: str,
    checkpoint: str,
    strict: bool = False,
    text_output: str | None = None,
) -> BatchwiseJob:
    """Parse raw event lines and append the fired windows to ``output``.

    Invalid lines go to ``quarantine`` with their ``seq`` and reason, or fail the job if ``strict``.
    If ``text_output`` is set, fired windows are also written there as ``(key,count)`` lines.
    """

    def process_batch(batch: MicroBatch, parsed_df: DataFrame) -> WindowBatchResult:
        if batch.is_first or batch.tallies["bad"]:
            batch.meanwhile(batch.emit, select_invalid_lines(parsed_df), quarantine)
        result = windows.advance(batch, select_valid_events(parsed_df))
        _emit_fired_windows(batch, windows, result, output, text_output)
        return result

    # Keep the raw text only for invalid lines to reduce the cache size.
    is_invalid = F.col("status") != OK
    stream = parse_event_lines(lines, strict).withColumn(
        "line", F.when(is_invalid, F.col("line"))
    )
    outputs = [output, quarantine, text_output]
    return _build_job(
        stream,
        windows,
        process_batch,
        outputs,
        checkpoint,
        tallies={"bad": is_invalid},
        cached=True,
    )


def event_windows_job(
    events: DataFrame,
    windows: EventWindows,
    output: str,
    checkpoint: str,
    late_output: str | None = None,
    text_output: str | None = None,
    archive: DataFrame | None = None,
) -> BatchwiseJob:
    """Append the fired windows of typed events to ``output``, and late events to ``late_output``.

    If flushing is enabled, a ``flushed`` column marks the windows fired at end of input. A new job
    first backfills from ``archive``, written as batch -1, and the stream continues from the
    resulting watermark and open windows. The archive is not read again after the backfill.
    """

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> WindowBatchResult:
        result = windows.advance(batch, batch_df)
        if late_output is not None:
            late_df = result.late.select(
                *events.columns, window_start_column(windows.size_ms)
            )
            batch.meanwhile(batch.emit, late_df, late_output)
        _emit_fired_windows(batch, windows, result, output, text_output)
        return result

    job = _build_job(
        windows.usable(events),
        windows,
        process_batch,
        [output, late_output, text_output],
        checkpoint,
    )
    if archive is not None:
        job.backfill(windows.usable(archive))
    return job


def rollup_job(
    events: DataFrame,
    windows: EventWindows,
    windows_per_period: int,
    window_output: str,
    period_output: str,
    checkpoint: str,
) -> BatchwiseJob:
    """Append fired windows to ``window_output`` and their period rollups to ``period_output``.

    A period is emitted once its last window has fired, even if that window is empty. Each row has
    ``period_start_ms``, the keys, ``event_count`` and ``peak_count``, the key's top window count.
    """
    require_at_least(1, windows_per_period=windows_per_period)
    period, keys = F.col("period"), windows.keys
    period_start = window_start(period, windows.size_ms * windows_per_period).alias(
        "period_start_ms"
    )
    last_window = period * windows_per_period + (windows_per_period - 1)

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> WindowBatchResult:
        result = windows.advance(batch, batch_df)
        _emit_fired_windows(batch, windows, result, window_output)

        window_counts_df = result.fired.select(
            floor_div(F.col(WINDOW_COL), windows_per_period).alias("period"),
            *keys,
            "event_count",
            F.col("event_count").alias("peak_count"),
        )
        periods_df = batch.cache(
            window_counts_df.unionByName(
                batch.carried("open_periods", window_counts_df.schema)
            )
            .groupBy(period, *keys)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("peak_count").alias("peak_count"),
            )
        )
        is_closed = result.clock.has_closed(last_window)
        batch.meanwhile(batch.carry, "open_periods", periods_df.filter(~is_closed))
        if batch.is_first or result.has_moved:
            closed_df = periods_df.filter(is_closed).select(
                period_start, *keys, "event_count", "peak_count"
            )
            batch.emit(closed_df, period_output)
        return result

    stream = windows.usable(events)
    outputs = [window_output, period_output]
    return _build_job(
        stream,
        windows,
        process_batch,
        outputs,
        checkpoint,
        {"rollup": windows_per_period},
    )


def window_totals_job(
    events: DataFrame, windows: EventWindows, output: str, checkpoint: str
) -> JobChain:
    """Append each fired window's counts with the key's ``running_total`` in event time.

    Windows fire in ascending order, so the running sum job can consume them directly.
    """
    (key,) = windows.keys
    fired_path = f"{checkpoint}/fired"
    schema = f"window_start_ms bigint, {events.select(key).schema.toDDL()}, event_count bigint"
    counts_df = read_output_stream(events.sparkSession, fired_path, schema)
    column_args = {"key": key, "value": "event_count", "order": "window_start_ms"}
    return JobChain(
        event_windows_job(events, windows, fired_path, f"{checkpoint}/windows"),
        running_sum_job(
            counts_df,
            output,
            f"{checkpoint}/totals",
            keep=["event_count"],
            **column_args,
        ),
    )


def top_keys_job(
    events: DataFrame, windows: EventWindows, top_n: int, output: str, checkpoint: str
) -> BatchwiseJob:
    """Append each fired window's top N keys by count, breaking ties by key in code point order."""
    require_at_least(1, places=top_n)
    start_col = window_start_column(windows.size_ms)
    order_by = [F.desc("event_count"), *windows.keys]

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> WindowBatchResult:
        result = windows.advance(batch, batch_df)
        if batch.is_first or result.has_moved:
            ranked_df = top_n_per_group(result.fired, [WINDOW_COL], order_by, top_n)
            batch.emit(
                ranked_df.select(start_col, "place", *windows.keys, "event_count"),
                output,
            )
        return result

    return _build_job(
        windows.usable(events), windows, process_batch, [output], checkpoint
    )


def _emit_fired_windows(
    batch: MicroBatch,
    windows: EventWindows,
    result: WindowBatchResult,
    output: str,
    text_output: str | None = None,
) -> None:
    """Write any fired windows. The first batch always writes, to establish the output schema."""
    if not (batch.is_first or result.has_moved):
        return
    fired_df = result.fired
    if text_output is not None:
        batch.meanwhile(
            batch.emit_lines,
            fired_df.select(*windows.keys, *windows.measures),
            text_output,
        )
    if windows.flush:
        fired_df = fired_df.withColumn("flushed", F.lit(batch.is_last))
    batch.emit(with_window_bounds(fired_df, windows.size_ms), output)


def _build_job(
    stream: DataFrame,
    windows: EventWindows,
    process_batch: Callable[[MicroBatch, DataFrame], WindowBatchResult],
    outputs: Sequence[str | None],
    checkpoint: str,
    settings: Mapping[str, Any] | None = None,
    **options: Any,
) -> BatchwiseJob:
    """Build a windowed streaming job.

    While a watermark tick is pending, each batch feeds back a heartbeat row to trigger the next.
    """
    spark = stream.sparkSession
    heartbeats = FeedbackChannel(spark, checkpoint, f"{_WAKE_UP_COL} bigint")
    if windows.fires_when_idle:
        stream = stream.unionByName(heartbeats.follow(), allowMissingColumns=True)

    def run_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows
        if windows.fires_when_idle:
            batch_df = batch_df.filter(F.col(_WAKE_UP_COL).isNull()).drop(_WAKE_UP_COL)
        if process_batch(batch, batch_df).clock.due_ms is not None:
            heartbeats.send(
                spark.range(1, numPartitions=1).toDF(_WAKE_UP_COL), batch.number
            )

    return BatchwiseJob(
        stream,
        checkpoint,
        run_batch,
        outputs=[path for path in outputs if path is not None],
        settings=windows.settings | dict(settings or {}),
        closing_step=windows.fires_at_end,
        order=F.col("seq") if windows.fires_when_idle else windows.policy.position,
        feeds_itself=windows.fires_when_idle,
        **options,
    )
