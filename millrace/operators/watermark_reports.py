"""Diagnostic reports on watermark behavior over a stored event stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions import folds
from millrace.functions.event_time import window_number, window_start
from millrace.operators.events import OK
from millrace.operators.firing import FIRE_AT, IS_LATE, POSITION, replay_events
from millrace.operators.partitioning import Lookup
from millrace.operators.scan import with_running_aggregates
from millrace.operators.watermarks import WatermarkPolicy
from millrace.operators.windows import WINDOW_COL, event_count, window_start_column
from millrace.storage import pin


def count_lines_by_status(
    parsed_lines: DataFrame, size_ms: int, policy: WatermarkPolicy, by: str
) -> DataFrame:
    """Count the total, invalid, late, emitted and pending raw lines for each value of ``by``."""
    return (
        replay_events(parsed_lines, size_ms, policy)
        .groupBy(by)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("status") != OK).alias("bad_count"),
            F.count_if(IS_LATE).alias("late_count"),
            F.count_if(F.col(POSITION) <= F.col(FIRE_AT)).alias("fired_count"),
            F.count_if(F.col(WINDOW_COL).isNotNull() & F.col(FIRE_AT).isNull()).alias(
                "pending_count"
            ),
        )
    )


def describe_firings(
    events: DataFrame, size_ms: int, policy: WatermarkPolicy
) -> DataFrame:
    """Report each window's triggering event, delay past its end, and on-time and late counts."""
    _require_per_event_policy(policy)
    windows = pin(
        replay_events(events, size_ms, policy)
        .groupBy(window_start_column(size_ms), F.col(FIRE_AT).alias("fire_seq"))
        .agg(
            F.count_if(~F.col(IS_LATE)).alias("kept_count"),
            F.count_if(IS_LATE).alias("late_count"),
        )
    )
    arrival_times = events.select(
        F.col("seq").alias("fire_seq"), F.unix_millis("received_at").alias("fired_ms")
    )
    fire_seq_lookup = Lookup(
        windows.select("fire_seq").distinct(), ["fire_seq"], windows.count()
    )
    firing_events = fire_seq_lookup.join_to(
        arrival_times, spread_by="fire_seq", how="left_semi"
    )
    wait_ms = F.col("fired_ms") - F.col("window_start_ms") - size_ms
    return windows.join(firing_events, "fire_seq", "left").select(
        "window_start_ms",
        "fire_seq",
        wait_ms.alias("wait_ms"),
        "kept_count",
        "late_count",
    )


def count_open_counters(
    events: DataFrame, size_ms: int, policy: WatermarkPolicy
) -> DataFrame:
    """Count the (window, key) counters a streaming job holds in state and evicts at each firing."""
    _require_per_event_policy(policy)
    counters = (
        replay_events(events, size_ms, policy)
        .filter(~F.col(IS_LATE))
        .groupBy(WINDOW_COL, "event_key", FIRE_AT)
        .agg(F.min("seq").alias("opened_at"))
    )
    transitions = F.stack(
        F.lit(2), "opened_at", F.lit(False), FIRE_AT, F.lit(True)
    ).alias("seq", "closes")
    state_changes = pin(
        counters.select(transitions)
        .filter(F.col("seq").isNotNull())
        .groupBy("seq")
        .agg(
            F.count_if(~F.col("closes")).alias("opened"),
            F.count_if("closes").alias("closed"),
        )
    )
    open_count_reducer = folds.total(F.col("opened") - F.col("closed"))
    return (
        with_running_aggregates(
            state_changes, {"left_open": open_count_reducer}, order=["seq"]
        )
        .filter(F.col("closed") > 0)
        .select(
            F.col("seq").alias("fire_seq"),
            (F.col("left_open") + F.col("closed")).alias("open_counters"),
            F.col("closed").alias("closed_counters"),
        )
    )


def trace_watermarks(
    events: DataFrame, policies: Mapping[str, WatermarkPolicy]
) -> DataFrame:
    """Add one column per policy with the current watermark after each event is processed."""
    per_event_reducers = {
        name: folds.max_reducer(policy.offer)
        for name, policy in policies.items()
        if policy.tick_ms is None
    }
    traced_df = (
        with_running_aggregates(events, per_event_reducers, order=["seq"])
        if per_event_reducers
        else events
    )
    for name, policy in policies.items():
        if policy.tick_ms is not None:
            tick_lookup = _build_tick_watermark_lookup(events, policy, name)
            traced_df = tick_lookup.join_to(
                traced_df.withColumn("_tick", policy.position), spread_by="seq"
            )
        traced_df = traced_df.withColumn(
            name, F.greatest(name, F.lit(policy.initial_ms).cast("long"))
        )
    return traced_df.select(*events.columns, *policies)


def summarize_progress(
    events: DataFrame, policies: Mapping[str, WatermarkPolicy], period_ms: int
) -> DataFrame:
    """Report each watermark's number of advances and final value per period of ``received_at``.

    The columns are ``period_start_ms``, ``event_count``, ``<policy>_advances`` and ``<policy>_ms``.
    Among events with the same candidate watermarks, only the first can advance a watermark, so they
    are deduplicated before the ordered scan. One probe row per period, at its highest ``seq``,
    captures the final value.
    """
    require_at_least(1, period_ms=period_ms)
    for policy in policies.values():
        _require_per_event_policy(policy)
    period = window_number(F.unix_millis("received_at"), period_ms).alias("period")
    candidate_cols = [policy.offer.alias(name) for name, policy in policies.items()]
    candidates = pin(
        events.groupBy(period, *candidate_cols).agg(
            F.min("seq").alias("seq"), F.max("seq").alias("last_seq"), event_count()
        )
    )
    probes = candidates.groupBy("period").agg(F.max("last_seq").alias("seq"))
    scanned_df = with_running_aggregates(
        candidates.unionByName(probes, allowMissingColumns=True),
        {f"{name}_before": folds.max_reducer(F.col(name)) for name in policies},
        order=["seq"],
        exclusive=True,
    )
    advance_counts, final_watermarks = [], []
    for name, policy in policies.items():
        previous = F.greatest(f"{name}_before", F.lit(policy.initial_ms).cast("long"))
        current = F.greatest(name, previous)
        advance_counts.append(
            F.count_if(~current.eqNullSafe(previous)).alias(f"{name}_advances")
        )
        final_watermarks.append(F.max(current).alias(f"{name}_ms"))
    return scanned_df.groupBy(
        window_start(F.col("period"), period_ms).alias("period_start_ms")
    ).agg(F.sum("event_count").alias("event_count"), *advance_counts, *final_watermarks)


def _build_tick_watermark_lookup(
    events: DataFrame, policy: WatermarkPolicy, name: str
) -> Lookup:
    ticks = pin(
        events.groupBy(policy.position.alias("_tick")).agg(
            F.max(policy.offer).alias(name)
        )
    )
    row_count = ticks.count()
    tick_watermarks = with_running_aggregates(
        ticks,
        {name: folds.max_reducer(F.col(name))},
        order=["_tick"],
        exclusive=True,
        row_count=row_count,
    )
    return Lookup(tick_watermarks, ["_tick"], row_count)


def _require_per_event_policy(policy: WatermarkPolicy) -> None:
    if policy.tick_ms is not None:
        raise ValueError(
            "this report follows single events, so it needs a policy without ticks"
        )
