"""Streaming event-time windows with per-event accuracy under any watermark policy.

Spark's built-in watermark advances between micro-batches, so which events it drops depends on batch
boundaries. This module applies the batch firing logic to each micro-batch instead, and checkpoints
two pieces of state: the watermark and the partial aggregates of open windows.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.functions.integers import LONG_MAX, LONG_MIN
from millrace.operators import firing
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.partitioning import Lookup
from millrace.operators.watermarks import WatermarkPolicy
from millrace.operators.windows import KEY_COLS, WINDOW_COL, with_window_bounds
from millrace.streaming.checkpoint import Checkpoint
from millrace.streaming.micro_batch import MicroBatch

OPEN_WINDOWS_STATE = "open_windows"
WATERMARK_STATE = "clock"
_INPUT_WATERMARKS_STATE = "input_clocks"
_INPUT_COL = "_input"

# How long a live job waits after a tick ends for lines that were read during that tick.
IDLE_GRACE_MS = 1_000


class WatermarkState(NamedTuple):
    """Watermark progress, expressed as window indexes; ``None`` means no watermark yet.

    With periodic watermarks, the latest tick may continue into the next micro-batch. Windows
    covered by its candidate watermarks (up to ``offered_through``) stay open until it ends. A live
    job waits until the wall-clock deadline ``due_ms``. Once ``overdue``, an empty batch ends the
    tick.
    """

    closed_through: int | None = None
    offered_through: int | None = None
    open_tick: int | None = None
    due_ms: int | None = None
    overdue: bool = False

    def has_closed(self, window: Column) -> Column:
        return _is_at_most(window, self.closed_through)

    def fired_at(self, window: Column) -> Column:
        """Return the position at which earlier candidate watermarks fire ``window``, or null."""
        return F.when(self.has_closed(window), firing.MIN_POSITION).when(
            _is_at_most(window, self.offered_through), self.open_tick
        )


class WindowBatchResult(NamedTuple):
    """The result of a micro-batch: rows for the fired windows and the dropped late events."""

    fired: DataFrame
    late: DataFrame
    clock: WatermarkState
    has_moved: bool


class EventWindows:
    """Tumbling windows grouped by ``keys``, over events with ``seq`` and the policy's time column.

    ``measures`` defines the aggregates per window and key (default: ``event_count``). ``flush``
    fires all remaining windows at end of input. ``fire_seq`` adds a column of that name identifying
    the event that fired each window.

    A tick normally ends on the first event of a later tick, so replaying recorded arrival times
    gives the same result at any speed. For live input, set ``idle_grace_ms`` to also end a tick
    once the local clock is that far past its end and no new event has arrived.
    """

    def __init__(
        self,
        size_ms: int,
        policy: WatermarkPolicy,
        measures: Mapping[str, folds.Reducer] | None = None,
        *,
        keys: Sequence[str] = KEY_COLS,
        flush: bool = False,
        fire_seq: bool = False,
        idle_grace_ms: int | None = None,
    ) -> None:
        if fire_seq and policy.tick_ms is not None:
            raise ValueError("under ticks no single event fires a window")
        self.size_ms = size_ms
        self.policy = policy
        self.measures = measures or {"event_count": folds.count()}
        self.keys = list(keys)
        self.flush = flush
        self._fire_seq = fire_seq
        self._idle_grace_ms = idle_grace_ms
        self._stamps = firing.build_firing_columns(size_ms, policy)

    @property
    def settings(self) -> dict[str, Any]:
        base = {
            "size_ms": self.size_ms,
            "keys": self.keys,
            "measures": list(self.measures),
        }
        return base | self.policy.settings

    @property
    def fires_at_end(self) -> bool:
        """Whether windows can fire at end of input, which also ends the last tick."""
        return self.flush or self.policy.tick_ms is not None

    @property
    def fires_when_idle(self) -> bool:
        return None not in (self.policy.tick_ms, self._idle_grace_ms)

    def usable(self, events: DataFrame) -> DataFrame:
        """Drop events with a null event time or first key. Other keys may be null."""
        return drop_null_rows(events, self.policy.time, *self.keys[:1])

    def advance(self, batch: MicroBatch, events: DataFrame) -> WindowBatchResult:
        """Process a batch's events, then checkpoint the watermark and the open windows."""
        prev_state = WatermarkState(**batch.carried_value(WATERMARK_STATE, {}))
        window = F.col(WINDOW_COL)
        annotated = events.withColumns(self._stamps).withColumn(
            firing.FIRED_EARLIER,
            F.least(firing.FIRED_EARLIER, prev_state.fired_at(window)),
        )
        value_cols = [
            measure.value.alias(name) for name, measure in self.measures.items()
        ]
        schema = self._reduce(
            annotated.select(WINDOW_COL, *self.keys, *value_cols)
        ).schema.toNullable()
        open_windows = batch.carried(OPEN_WINDOWS_STATE, schema)

        if batch.is_last:
            watermark = LONG_MAX if self.flush else prev_state.offered_through
            state = WatermarkState(watermark, watermark)
            windows = open_windows
            late_events = annotated
            if self._fire_seq:
                windows = windows.withColumn(firing.FIRE_AT, F.lit(None).cast("long"))
        else:
            firing_input = annotated
            if self._fire_seq:
                firing_input = annotated.unionByName(
                    open_windows.select(WINDOW_COL), allowMissingColumns=True
                )
            firings, state = self._find_firings(batch, firing_input, prev_state)
            classified = firing.with_firings(annotated, firings)
            late_events = classified.filter(firing.IS_LATE)
            on_time = classified.filter(~F.col(firing.IS_LATE)).select(
                WINDOW_COL, *self.keys, *value_cols
            )
            windows = batch.cache(
                self._reduce(on_time.unionByName(open_windows)).to(schema)
            )
            if self._fire_seq:
                windows = firings.join_to(windows, spread_by=schema.names[1])

        state = WatermarkState(**batch.carry_value(WATERMARK_STATE, state._asdict()))
        is_closed = state.has_closed(window)
        batch.meanwhile(
            batch.carry,
            OPEN_WINDOWS_STATE,
            windows.filter(~is_closed).select(*schema.names),
        )
        return WindowBatchResult(
            windows.filter(is_closed).withColumnRenamed(firing.FIRE_AT, "fire_seq"),
            late_events.select(*events.columns, WINDOW_COL),
            state,
            has_moved=state.closed_through != prev_state.closed_through,
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(WINDOW_COL, *self.keys).agg(
            *(
                reducer.aggregate(F.col(name)).alias(name)
                for name, reducer in self.measures.items()
            )
        )

    def _find_firings(
        self, batch: MicroBatch, annotated: DataFrame, prev_state: WatermarkState
    ) -> tuple[Lookup, WatermarkState]:
        """Return the firing table for the annotated events and the updated watermark state."""
        summaries = batch.cache(firing.summarize_windows(annotated))
        first_closed = F.col(firing.FIRST_CLOSED)
        summary_count, candidate, candidate_position, last_position = summaries.agg(
            F.count("*"),
            _max_candidate_window(),
            F.max_by(first_closed, F.when(first_closed.isNotNull(), F.col(WINDOW_COL))),
            F.max(firing.LAST_SEEN),
        ).first()
        firings = firing.build_firing_table(summaries, summary_count)
        max_candidate = _max_or_none(candidate, prev_state.offered_through)
        if self.policy.tick_ms is None:
            return firings, WatermarkState(max_candidate, max_candidate)

        open_tick = _max_or_none(last_position, prev_state.open_tick)
        tick_ended = open_tick != prev_state.open_tick or (
            prev_state.overdue and last_position is None
        )
        closed_through = (
            prev_state.offered_through if tick_ended else prev_state.closed_through
        )
        if candidate is not None and candidate_position == open_tick:
            candidate = (
                summaries.filter(first_closed < open_tick)
                .agg(F.max(WINDOW_COL))
                .first()[0]
            )
        state = WatermarkState(
            _max_or_none(closed_through, candidate), max_candidate, open_tick
        )
        return firings, self._with_deadline(state, prev_state)

    def _with_deadline(
        self, state: WatermarkState, prev_state: WatermarkState
    ) -> WatermarkState:
        if not self.fires_when_idle or state.closed_through == state.offered_through:
            return state
        now_ms = time.time_ns() // 1_000_000
        tick_ms = self.policy.tick_ms
        # Handle clock skew: if the source clock is ahead, wait at most one tick plus grace period.
        deadline_ms = (
            min(state.open_tick * tick_ms, now_ms) + tick_ms + self._idle_grace_ms
        )
        if prev_state.due_ms is not None and prev_state.open_tick == state.open_tick:
            deadline_ms = prev_state.due_ms
        return state._replace(due_ms=deadline_ms, overdue=now_ms >= deadline_ms)


class MergedEventWindows(EventWindows):
    """Windows over multiple inputs, fired by the minimum of the per-input watermarks.

    ``inputs`` lists the allowed values of ``input_column``; any other value fails the job. An input
    that is idle or has not started holds back the watermark indefinitely, keeping windows open.
    """

    def __init__(
        self,
        size_ms: int,
        policy: WatermarkPolicy,
        input_column: str,
        inputs: Sequence[int | str],
        **options: Any,
    ) -> None:
        if policy.tick_ms is not None:
            raise ValueError("merged inputs need a policy without ticks")
        super().__init__(size_ms, policy, **options)
        self._inputs = sorted(set(inputs))
        input_pos = F.array_position(F.lit([*self._inputs, None]), F.col(input_column))
        unknown_input_error = F.raise_error(
            f"{input_column} is none of the inputs {self._inputs}"
        )
        self._stamps[_INPUT_COL] = F.when(input_pos > 0, input_pos - 1).otherwise(
            unknown_input_error
        )

    @property
    def settings(self) -> dict[str, Any]:
        return super().settings | {"inputs": self._inputs}

    def _find_firings(
        self, batch: MicroBatch, annotated: DataFrame, prev_state: WatermarkState
    ) -> tuple[Lookup, WatermarkState]:
        """Find firings, seeding each input with its previous watermark to include idle inputs."""
        watermarks = batch.carried_value(
            _INPUT_WATERMARKS_STATE, [None] * len(self._inputs)
        )
        seed_rows = annotated.sparkSession.range(1).select(
            F.posexplode(F.lit(watermarks).cast("array<long>")).alias(
                _INPUT_COL, firing.CLOSES
            ),
            F.lit(LONG_MIN).alias(WINDOW_COL),
            F.lit(firing.MIN_POSITION).alias(firing.POSITION),
        )
        # Open windows included only to find their firing position can be assigned to any input.
        seeded = annotated.unionByName(seed_rows, allowMissingColumns=True).fillna(
            {_INPUT_COL: 0}
        )
        summaries = batch.cache(firing.summarize_windows(seeded, [_INPUT_COL]))
        candidates = dict(
            summaries.groupBy(_INPUT_COL).agg(_max_candidate_window()).collect()
        )
        watermarks = batch.carry_value(
            _INPUT_WATERMARKS_STATE, [*map(candidates.get, range(len(self._inputs)))]
        )
        min_watermark = None if None in watermarks else min(watermarks, default=None)
        return firing.build_merged_firing_table(
            summaries, _INPUT_COL, batch.cache
        ), WatermarkState(min_watermark, min_watermark)


def read_pending_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the windows a stopped job has not yet emitted, with their partial aggregates."""
    job_checkpoint = Checkpoint(spark, checkpoint)
    return with_window_bounds(
        job_checkpoint.read_carried(OPEN_WINDOWS_STATE),
        job_checkpoint.read_settings()["size_ms"],
    )


def _max_candidate_window() -> Column:
    return F.max(F.when(F.col(firing.FIRST_CLOSED).isNotNull(), F.col(WINDOW_COL)))


def _is_at_most(window: Column, limit: int | None) -> Column:
    return F.lit(False) if limit is None else window <= limit


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
