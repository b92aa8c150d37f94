"""Compute when each window fires under a watermark policy, without sorting the events.

A candidate watermark closes every window up to some window number. A window therefore fires at the
earliest position whose candidate closes it or a later window, which is a running minimum over one
row per window. The events themselves are only aggregated and then joined to that table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions import folds
from millrace.functions.event_time import last_closed_window, window_number
from millrace.functions.integers import LONG_MIN
from millrace.operators.partitioning import Lookup
from millrace.operators.scan import with_running_aggregates
from millrace.operators.watermarks import WatermarkPolicy
from millrace.operators.windows import (
    KEY_COLS,
    WINDOW_COL,
    event_count,
    window_start_column,
    with_window_bounds,
)
from millrace.storage import pin

# Annotated event columns: the seq or tick, the highest window closed by the event's candidate
# watermark, and its window's firing position if the window fired before the current batch.
POSITION = "position"
CLOSES = "closes_through"
FIRED_EARLIER = "fired_earlier_at"

# Window summary columns.
FIRST_CLOSED = "first_closed_at"
LAST_SEEN = "last_seen_at"

# Replayed event columns: the window's firing position, and whether the event arrived after it.
FIRE_AT = "fire_at"
IS_LATE = "is_late"

# Sentinel firing position for a window that closed before any event in the current batch.
MIN_POSITION = LONG_MIN


def build_firing_columns(size_ms: int, policy: WatermarkPolicy) -> dict[str, Column]:
    """Build the columns that annotate an event with its window, position and windows closed."""
    require_at_least(1, size_ms=size_ms)
    time = F.col(policy.time)
    initial_watermark = F.lit(policy.initial_ms)
    return build_per_row_firing_columns(
        time, F.lit(size_ms), policy.position, policy.offer, initial_watermark
    )


def build_per_row_firing_columns(
    time: Column,
    size: Column,
    position: Column,
    candidate_watermark: Column,
    initial_watermark: Column,
) -> dict[str, Column]:
    """Like ``build_firing_columns``, but for settings that may vary by row."""
    window = window_number(time, size)
    return {
        WINDOW_COL: window,
        POSITION: position,
        CLOSES: last_closed_window(candidate_watermark.cast("long"), size),
        FIRED_EARLIER: F.when(
            window <= last_closed_window(initial_watermark.cast("long"), size),
            MIN_POSITION,
        ),
    }


def summarize_windows(annotated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per window that has events or is the highest closed by a candidate watermark.

    ``FIRST_CLOSED`` is the first position of such a candidate, and ``LAST_SEEN`` is the last
    position of any event that contributes to the row.
    """
    pairs = annotated.groupBy(*by, WINDOW_COL, CLOSES).agg(
        F.min(POSITION).alias(FIRST_CLOSED), F.max(POSITION).alias(LAST_SEEN)
    )
    unpivoted = F.stack(F.lit(2), CLOSES, FIRST_CLOSED, WINDOW_COL, F.lit(None)).alias(
        WINDOW_COL, FIRST_CLOSED
    )
    return (
        pairs.select(*by, unpivoted, LAST_SEEN)
        .filter(F.col(WINDOW_COL).isNotNull())
        .groupBy(*by, WINDOW_COL)
        .agg(F.min(FIRST_CLOSED).alias(FIRST_CLOSED), F.max(LAST_SEEN).alias(LAST_SEEN))
    )


def build_firing_table(
    summaries: DataFrame, row_count: int, by: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of each summarized window's ``FIRE_AT`` position, null if it never fires."""
    scanned = with_running_aggregates(
        summaries,
        {FIRE_AT: folds.min_reducer(F.col(FIRST_CLOSED))},
        order=[WINDOW_COL],
        keys=by,
        descending=True,
        row_count=row_count,
    )
    return Lookup(
        scanned.select(*by, WINDOW_COL, FIRE_AT), [*by, WINDOW_COL], row_count
    )


def find_firings(annotated: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Build the firing table for annotated events, with a separate watermark per ``by`` group."""
    summaries = pin(summarize_windows(annotated, by))
    return build_firing_table(summaries, summaries.count(), by)


def with_firings(annotated: DataFrame, firings: Lookup) -> DataFrame:
    """Add ``FIRE_AT`` and ``IS_LATE`` to annotated events.

    An event is counted before it advances the watermark, so the one firing a window is not late.
    """
    return (
        firings.join_to(annotated, spread_by=POSITION)
        .withColumn(FIRE_AT, F.least(FIRE_AT, FIRED_EARLIER))
        .withColumn(IS_LATE, F.coalesce(F.col(POSITION) > F.col(FIRE_AT), F.lit(False)))
    )


def replay_events(
    events: DataFrame, size_ms: int, policy: WatermarkPolicy
) -> DataFrame:
    """Replay stored events, adding each event's window, ``FIRE_AT`` and ``IS_LATE``."""
    annotated = events.withColumns(build_firing_columns(size_ms, policy))
    return with_firings(annotated, find_firings(annotated))


def replay_merged_inputs(
    events: DataFrame, size_ms: int, policy: WatermarkPolicy, input_column: str
) -> DataFrame:
    """Like ``replay_events``, but fire windows on the minimum of the per-input watermarks."""
    annotated = events.withColumns(build_firing_columns(size_ms, policy))
    summaries = pin(summarize_windows(annotated, [input_column]))
    return with_firings(
        annotated, build_merged_firing_table(summaries, input_column, pin)
    )


def build_merged_firing_table(
    summaries: DataFrame,
    input_column: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> Lookup:
    """Build the firing table from per-input summaries. ``materialize`` stores a result for reuse.

    A window fires once every input's watermark has passed it. To avoid a cross join of windows and
    inputs, each input records when it first closes a window above each of its own summary rows.
    All higher windows are blocked until then, so a window fires at the maximum position recorded
    for the windows below it.
    """
    input_progress = with_running_aggregates(
        summaries,
        {"passed_at": folds.min_reducer(F.col(FIRST_CLOSED))},
        order=[WINDOW_COL],
        keys=[input_column],
        descending=True,
        exclusive=True,
    )
    # Every window waits for each input's first watermark, whose null window number sorts first.
    first_watermarks = summaries.groupBy(input_column).agg(
        F.min(FIRST_CLOSED).alias("passed_at")
    )
    lower_bounds = materialize(
        input_progress.unionByName(first_watermarks, allowMissingColumns=True)
        .groupBy(WINDOW_COL)
        .agg(
            F.max("passed_at").alias("until"),
            F.max(F.isnull("passed_at")).alias("forever"),
        )
    )
    row_count = lower_bounds.count()
    running_bounds = with_running_aggregates(
        lower_bounds,
        {name: folds.max_reducer(F.col(name)) for name in ("until", "forever")},
        order=[WINDOW_COL],
        exclusive=True,
        row_count=row_count,
    )
    firings = running_bounds.select(
        WINDOW_COL, F.when(~F.col("forever"), F.col("until")).alias(FIRE_AT)
    )
    return Lookup(firings, [WINDOW_COL], row_count)


def fired_counts(
    replayed: DataFrame,
    size_ms: int,
    policy: WatermarkPolicy,
    keys: Sequence[str] = KEY_COLS,
) -> DataFrame:
    """Return the ``event_count`` per fired window and key that a streaming job would have emitted.

    ``fire_seq`` identifies the event that fired the window or, for periodic watermarks, the last
    event of the firing tick.
    """
    counts = (
        replayed.filter(F.col(POSITION) <= F.col(FIRE_AT))
        .groupBy(WINDOW_COL, *keys, FIRE_AT)
        .agg(event_count())
    )
    if policy.tick_ms is None:
        counts = counts.withColumnRenamed(FIRE_AT, "fire_seq")
    else:
        tick_ends = replayed.groupBy(F.col(POSITION).alias(FIRE_AT)).agg(
            F.max("seq").alias("fire_seq")
        )
        counts = counts.join(tick_ends, FIRE_AT)
    return with_window_bounds(
        counts.select(WINDOW_COL, *keys, "event_count", "fire_seq"), size_ms
    )


def count_fired_windows(
    events: DataFrame,
    size_ms: int,
    policy: WatermarkPolicy,
    keys: Sequence[str] = KEY_COLS,
) -> DataFrame:
    """Replay stored events under ``policy`` and return their ``fired_counts``."""
    return fired_counts(replay_events(events, size_ms, policy), size_ms, policy, keys)


def select_late_events(
    replayed: DataFrame,
    size_ms: int,
    keys: Sequence[str] = KEY_COLS,
    time: str = "ts_ms",
) -> DataFrame:
    """Return the late events with their window start and firing position."""
    return replayed.filter(IS_LATE).select(
        "seq", *keys, time, window_start_column(size_ms), FIRE_AT
    )
