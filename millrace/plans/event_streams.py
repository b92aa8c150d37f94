"""Queries that replay the event tables through the streaming window jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.functions.integers import narrow, widen
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.arrival_model import split_in_half
from millrace.operators.events import (
    select_valid_events,
    parse_event_lines,
    drop_incomplete_events,
)
from millrace.operators.watermarks import (
    DELAY_MS,
    WINDOW_MS,
    WatermarkPolicy,
    bounded,
    periodic,
    punctuated,
)
from millrace.plans.event_time import MERGED_WATERMARK_WINDOWS_SQL
from millrace.plans.sql_parts import (
    MARKER_FIRE_CONDITION,
    PARSED_LINES_CTE,
    floor_to_multiple,
    to_epoch_ms,
    build_replay_cte,
    build_periodic_watermark_cte,
)
from millrace.plans.workspace import Workspace, replay_table, read_events
from millrace.sinks.batches import read_output
from millrace.sources.tables import read_table
from millrace.streaming import window_jobs
from millrace.streaming.batch_watermark import window_counts_job
from millrace.streaming.checkpoint import BACKFILL_BATCH_ID
from millrace.streaming.event_windows import (
    EventWindows,
    MergedEventWindows,
    read_pending_windows,
)
from millrace.streaming.job import StreamJob
from millrace.streaming.trace import trace_job

_HOUR_MS = 3_600_000
_WINDOWS_PER_MINUTE = 6
_TOP_KEYS = 3

_FIRED_COUNTS = (
    "SELECT window_start_ms, window_end_ms, event_key, event_count FROM fired"
)


def stream_bounded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``event_lines`` in ten-second windows with a three-second watermark delay."""
    return _run_line_windows_job(spark, data_dir, bounded())


STREAM_BOUNDED_WINDOWS_SQL = (
    f"WITH {PARSED_LINES_CTE}, {build_replay_cte('parsed')} {_FIRED_COUNTS}"
)


def stream_periodic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``event_lines`` in ten-second windows with a watermark emitted every 200 ms."""
    return _run_line_windows_job(
        spark, data_dir, periodic(), order=F.unix_micros("received_at")
    )


STREAM_PERIODIC_WINDOWS_SQL = (
    f"WITH {PARSED_LINES_CTE}, {build_periodic_watermark_cte('parsed')} {_FIRED_COUNTS}"
)


def stream_punctuated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``event_lines`` in ten-second windows that only marker events can close."""
    return _run_line_windows_job(spark, data_dir, punctuated())


STREAM_PUNCTUATED_WINDOWS_SQL = f"""
WITH {PARSED_LINES_CTE}, {build_replay_cte("parsed", MARKER_FIRE_CONDITION)} {_FIRED_COUNTS}"""


def stream_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row of ``event_lines`` with the bounded watermark after its arrival."""
    workspace = Workspace(spark, "watermark-trace")

    def build_job(lines: DataFrame) -> StreamJob:
        events = select_valid_events(parse_event_lines(lines))
        return trace_job(events, bounded(), workspace.output, workspace.checkpoint)

    replay_table(
        read_table(spark, data_dir, "event_lines").select("seq", "line"), build_job
    )
    return read_output(spark, workspace.output)


STREAM_WATERMARK_TRACE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT seq, ts_ms, event_key, max(ts_ms) OVER (ORDER BY seq) - 3001 AS watermark_ms
FROM parsed WHERE status = 'ok'
"""


def stream_windows_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``timed_events`` in ten-second windows, flushing all open windows at end of input."""
    workspace = _run_event_windows_job(
        spark, data_dir, EventWindows(WINDOW_MS, bounded(), flush=True)
    )
    return read_output(spark, workspace.output)


STREAM_WINDOWS_FLUSH_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count,
       fire_seq IS NULL AS flushed
FROM replayed WHERE fire_seq IS NULL OR seq <= fire_seq GROUP BY ALL"""


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job, then read the counts it has not yet emitted from its checkpoint."""
    workspace = _run_event_windows_job(
        spark, data_dir, EventWindows(WINDOW_MS, bounded())
    )
    return read_pending_windows(spark, workspace.checkpoint)


PENDING_WINDOWS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count
FROM replayed WHERE fire_seq IS NULL GROUP BY ALL"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that the streaming job routes to a side output for later repair."""
    workspace = Workspace(spark, "late-events")
    late_dir = workspace.folder("late")
    windows = EventWindows(WINDOW_MS, bounded())
    replay_table(
        _read_typed_events(spark, data_dir),
        lambda events: window_jobs.event_windows_job(
            events,
            windows,
            workspace.output,
            workspace.checkpoint,
            late_output=late_dir,
        ),
    )
    return read_output(spark, late_dir)


STREAM_LATE_EVENTS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT seq, event_key, ts_ms, window_start_ms FROM replayed WHERE seq > fire_seq"""


def stream_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fired windows with custom reducers: the exact sum and maximum of ``amount``."""
    amount = F.col("amount")
    reducers = {
        "total": folds.total(widen(amount)),
        "largest": folds.max_reducer(amount),
    }
    workspace = _run_event_windows_job(
        spark, data_dir, EventWindows(WINDOW_MS, bounded(), reducers), "amount"
    )
    return read_output(spark, workspace.output).withColumn(
        "total", narrow(F.col("total"))
    )


STREAM_WINDOW_SUMS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms, window_end_ms, event_key,
       CAST(sum(amount) AS BIGINT) AS total, max(amount) AS largest
FROM replayed WHERE seq <= fire_seq GROUP BY ALL"""


def stream_merged_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window counts of ``timed_events`` using the minimum watermark across all feeds."""
    feeds = read_events(spark, data_dir).agg(F.collect_set("feed")).first()[0]
    windows = MergedEventWindows(WINDOW_MS, bounded(), "feed", feeds, fire_seq=True)
    return read_output(
        spark, _run_event_windows_job(spark, data_dir, windows, "feed").output
    )


STREAM_MERGED_WATERMARK_WINDOWS_SQL = MERGED_WATERMARK_WINDOWS_SQL


def windows_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per window, feed and sender: backfill the first half, then stream the rest."""
    workspace = Workspace(spark, "backfilled-windows")
    keys = ["feed", "sender_id"]
    windows = EventWindows(WINDOW_MS, bounded(time="ts_ms"), keys=keys)
    events = read_table(spark, data_dir, "timed_events").select("seq", "ts_ms", *keys)
    backfill_df, remaining_df = split_in_half(windows.usable(events))
    replay_table(
        remaining_df,
        lambda stream: window_jobs.event_windows_job(
            stream, windows, workspace.output, workspace.checkpoint, archive=backfill_df
        ),
    )
    is_backfilled = (F.col("batch") == BACKFILL_BATCH_ID).alias("backfilled")
    fired_windows = spark.read.parquet(workspace.output)
    return fired_windows.select("window_start_ms", *keys, "event_count", is_backfilled)


WINDOWS_BACKFILL_THEN_STREAM_SQL = f"""
WITH keyless AS (SELECT * REPLACE ('' AS event_key) FROM timed_events), {build_replay_cte("keyless")},
archive AS (
    SELECT seq FROM arrivals QUALIFY row_number() OVER (ORDER BY seq) <= (count(*) OVER () + 1) // 2
)
SELECT window_start_ms, feed, sender_id, count(*) AS event_count,
       min(fire_seq) <= (SELECT max(seq) FROM archive) AS backfilled
FROM replayed WHERE seq <= fire_seq GROUP BY window_start_ms, feed, sender_id"""


def stream_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fired ten-second counts into one-minute counts within the same job."""
    workspace = Workspace(spark, "window-rollup")
    rollup_dir = workspace.folder("minutes")
    windows = EventWindows(WINDOW_MS, bounded())
    replay_table(
        _read_typed_events(spark, data_dir),
        lambda events: window_jobs.rollup_job(
            events,
            windows,
            _WINDOWS_PER_MINUTE,
            workspace.output,
            rollup_dir,
            workspace.checkpoint,
        ),
    )
    return read_output(spark, rollup_dir).withColumnRenamed(
        "period_start_ms", "minute_start_ms"
    )


STREAM_WINDOW_ROLLUP_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT {floor_to_multiple("window_start_ms", 60000)} AS minute_start_ms, event_key,
       CAST(sum(event_count) AS BIGINT) AS event_count, max(event_count) AS peak_count
FROM fired WHERE minute_start_ms + 63000 <= (SELECT max(ts_ms) FROM arrivals) GROUP BY ALL"""


def stream_window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's running total of fired window counts in event-time order."""
    workspace = Workspace(spark, "window-totals")
    windows = EventWindows(WINDOW_MS, bounded())
    replay_table(
        _read_typed_events(spark, data_dir),
        lambda events: window_jobs.window_totals_job(
            events, windows, workspace.output, workspace.checkpoint
        ),
    )
    return read_output(spark, workspace.output)


STREAM_WINDOW_RUNNING_TOTALS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms, event_key, event_count,
       CAST(sum(event_count) OVER (PARTITION BY event_key ORDER BY window_start_ms) AS BIGINT)
           AS running_total
FROM fired"""


def stream_window_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three keys by event count for each fired window."""
    workspace = Workspace(spark, "top-keys")
    windows = EventWindows(WINDOW_MS, bounded())
    replay_table(
        _read_typed_events(spark, data_dir),
        lambda events: window_jobs.top_keys_job(
            events, windows, _TOP_KEYS, workspace.output, workspace.checkpoint
        ),
    )
    return read_output(spark, workspace.output)


STREAM_WINDOW_TOP_KEYS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms,
       CAST(row_number() OVER (
           PARTITION BY window_start_ms ORDER BY event_count DESC, event_key) AS INTEGER) AS place,
       event_key, event_count
FROM fired QUALIFY place <= 3"""


def stream_batch_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-second counts with Spark's built-in watermark, which admits some late events."""
    workspace = Workspace(spark, "batch-watermark")

    def build_job(events: DataFrame) -> StreamJob:
        return window_counts_job(
            drop_incomplete_events(events),
            "event_key",
            WINDOW_MS,
            DELAY_MS,
            workspace.output,
            workspace.checkpoint,
        )

    replay_table(_read_typed_events(spark, data_dir), build_job)
    return read_output(spark, workspace.output)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``events`` per hour and type, using a timestamp column as the event time."""
    workspace = Workspace(spark, "hourly-counts")

    def build_job(events: DataFrame) -> StreamJob:
        timed_events = events.withColumn("ts_ms", F.unix_millis("ts"))
        return window_counts_job(
            timed_events,
            "event_type",
            _HOUR_MS,
            DELAY_MS,
            workspace.output,
            workspace.checkpoint,
        )

    source_df = read_table(spark, data_dir, "events").select("ts", "event_type")
    replay_table(
        drop_null_rows(source_df, "ts", "event_type"),
        build_job,
        order=F.unix_micros("ts"),
    )
    return read_output(spark, workspace.output)


STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
WITH timed AS (
    SELECT {to_epoch_ms("ts")} AS ms, event_type FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
), hours AS (
    SELECT {floor_to_multiple("ms", 3600000)} AS window_start_ms, event_type FROM timed
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, event_type,
       count(*) AS event_count
FROM hours WHERE window_end_ms + 3000 <= (SELECT max(ms) FROM timed) GROUP BY ALL"""


def _read_typed_events(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_events").select(
        "seq", "event_key", "ts_ms", *values
    )


def _run_event_windows_job(
    spark: SparkSession, data_dir: str, windows: EventWindows, *values: str
) -> Workspace:
    workspace = Workspace(spark, "event-windows")
    replay_table(
        _read_typed_events(spark, data_dir, *values),
        lambda events: window_jobs.event_windows_job(
            events, windows, workspace.output, workspace.checkpoint
        ),
    )
    return workspace


def _run_line_windows_job(
    spark: SparkSession,
    data_dir: str,
    policy: WatermarkPolicy,
    order: Column | None = None,
) -> DataFrame:
    workspace = Workspace(spark, "line-windows")
    windows = EventWindows(WINDOW_MS, policy)
    replay_table(
        read_table(spark, data_dir, "event_lines").drop("sender_id"),
        lambda lines: window_jobs.line_windows_job(
            lines, windows, workspace.output, workspace.quarantine, workspace.checkpoint
        ),
        order,
    )
    return read_output(spark, workspace.output)
