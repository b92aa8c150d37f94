"""Tune watermark settings against historical events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions import folds
from millrace.functions.event_time import delayed_watermark, window_number
from millrace.functions.integers import saturating_subtract
from millrace.operators.firing import (
    FIRE_AT,
    find_firings,
    build_per_row_firing_columns,
    with_firings,
)
from millrace.operators.partitioning import Lookup, fits_broadcast
from millrace.operators.scan import with_running_aggregates
from millrace.operators.windows import WINDOW_COL, event_count
from millrace.storage import pin

# A quantile sketch of this size has a rank error below 0.02%.
_SKETCH_SIZE = 16_384
_OUTCOME_COLUMNS = ("fired_count", "late_count", "pending_count")
# Settings that share these keys give an event the same window and position. Tick 0 means no ticks.
_GRID_KEYS = ["window_ms", "tick_ms"]


def compare_settings(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the emitted, late and pending events for each user-supplied setting.

    Invalid settings get ``is_valid`` false and null counts. Valid ones are evaluated on a summary
    with one row per event time and marker, which scales with the time range, not the event volume.
    Counting late events takes a second scan, with one lookup per window size and tick.
    """
    validated = settings.withColumn("is_valid", _is_valid_setting())
    policy = F.col("policy_name")
    valid_settings = validated.filter("is_valid").select(
        "setting_id",
        "window_ms",
        F.when(policy != "punctuated", F.col("delay_ms")).alias("delay_ms"),
        F.when(policy == "periodic", F.col("tick_ms")).otherwise(0).alias("tick_ms"),
        F.when(policy == "punctuated", F.col("markers")).alias("markers"),
    )
    markers = valid_settings.select(F.explode_outer("markers").alias("marker"))
    can_broadcast = fits_broadcast(events.sparkSession, markers.count())
    maybe_broadcast = F.broadcast if can_broadcast else lambda df: df

    event_summary = pin(
        events.join(
            maybe_broadcast(markers.distinct()),
            F.col("event_key") == F.col("marker"),
            "left",
        )
        .groupBy("ts_ms", "marker")
        .agg(
            F.min("seq").alias("seq"),
            F.min("received_at").alias("received_at"),
            event_count(),
        )
    )
    windows = pin(
        _aggregate_windows(event_summary.crossJoin(maybe_broadcast(valid_settings)))
    )
    is_fired = F.col(FIRE_AT).isNotNull()
    num_events = F.col("event_count")
    num_late = F.sum("late_count")
    totals = (
        windows.unionByName(
            _count_late_events(events, windows, maybe_broadcast),
            allowMissingColumns=True,
        )
        .groupBy("setting_id")
        .agg(
            (F.sum(F.when(is_fired, num_events)) - F.zeroifnull(num_late)).alias(
                "fired_count"
            ),
            num_late.alias("late_count"),
            F.sum(F.when(~is_fired, num_events)).alias("pending_count"),
        )
    )
    counts = (
        F.when(F.col("is_valid"), F.zeroifnull(name)).alias(name)
        for name in _OUTCOME_COLUMNS
    )
    return validated.join(totals, "setting_id", "left").select(
        "setting_id", "is_valid", *counts
    )


def find_min_safe_delays(
    events: DataFrame, size_ms: int, targets_per_mille: Sequence[int]
) -> DataFrame:
    """Return the minimum bounded delay that keeps the late-event rate within each target.

    Each event has a minimum delay at which it is on time, so one histogram serves all targets.
    """
    require_at_least(1, size_ms=size_ms)
    window_remaining_ms = size_ms - 1 - F.pmod("ts_ms", F.lit(size_ms))
    required_delay = F.greatest(F.col("disorder_ms") - window_remaining_ms, F.lit(0))
    histogram = pin(
        with_disorder(events).groupBy(required_delay.alias("delay_ms")).count()
    )
    late_counts = with_running_aggregates(
        histogram,
        {"late_count": folds.total(F.col("count"))},
        order=["delay_ms"],
        descending=True,
        exclusive=True,
    ).withColumn("all_events", histogram.agg(F.sum("count")).scalar())

    def build_target_result(target: int) -> Column:
        require_at_least(0, target_per_mille=target)
        meets_target = F.zeroifnull("late_count") * 1000 <= F.col("all_events") * target
        return F.struct(
            F.lit(target).alias("target_per_mille"),
            F.zeroifnull(F.min(F.when(meets_target, F.col("delay_ms")))).alias(
                "delay_ms"
            ),
            F.zeroifnull(F.max(F.when(meets_target, F.col("late_count")))).alias(
                "late_count"
            ),
        )

    results = late_counts.agg(
        F.array(*map(build_target_result, targets_per_mille)).alias("answers")
    )
    return results.select(F.inline("answers"))


def disorder_quantiles(
    events: DataFrame, by: str, percents: Sequence[int]
) -> DataFrame:
    """Return exact ``event_count`` and ``max_ms`` and approximate ``p<percent>_ms`` per group.

    The sketch stores 64-bit integers, so each quantile is an observed ``disorder_ms`` value.
    """
    summary = (
        with_disorder(events)
        .groupBy(by)
        .agg(
            event_count(),
            F.max("disorder_ms").alias("max_ms"),
            F.kll_sketch_agg_bigint("disorder_ms", _SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in percents
    ]
    return summary.select(by, "event_count", "max_ms", *quantiles)


def with_disorder(events: DataFrame) -> DataFrame:
    """Add ``disorder_ms``, each event's lag behind the maximum event time seen so far."""
    scanned = with_running_aggregates(
        events, {"_newest": folds.max_reducer(F.col("ts_ms"))}, order=["seq"]
    )
    disorder = saturating_subtract(F.col("_newest"), F.col("ts_ms"))
    return scanned.withColumn("disorder_ms", disorder).drop("_newest")


def _is_valid_setting() -> Column:
    policy = F.col("policy_name")
    has_delay = F.col("delay_ms") >= 0
    has_required_params = (
        F.when(policy == "bounded", has_delay)
        .when(policy == "periodic", has_delay & (F.col("tick_ms") >= 1))
        .when(policy == "punctuated", F.col("markers").isNotNull())
    )
    return F.coalesce(has_required_params & (F.col("window_ms") >= 1), F.lit(False))


def _position() -> Column:
    tick_ms = F.col("tick_ms")
    tick_number = window_number(F.unix_millis("received_at"), tick_ms)
    return F.when(tick_ms > 0, tick_number).otherwise(F.col("seq"))


def _aggregate_windows(event_summary: DataFrame) -> DataFrame:
    """Return ``FIRE_AT`` and ``event_count`` (including late events) per setting and window."""
    time, delay = F.col("ts_ms"), F.col("delay_ms")
    marker_time = F.when(F.array_contains("markers", F.col("marker")), time)
    candidate_watermark = F.coalesce(delayed_watermark(time, delay), marker_time)
    initial_watermark = F.when(F.col("tick_ms") > 0, delayed_watermark(F.lit(0), delay))
    annotated = event_summary.withColumns(
        build_per_row_firing_columns(
            time,
            F.col("window_ms"),
            _position(),
            candidate_watermark,
            initial_watermark,
        )
    )
    return (
        with_firings(annotated, find_firings(annotated, by=["setting_id"]))
        .groupBy("setting_id", *_GRID_KEYS, WINDOW_COL, FIRE_AT)
        .agg(F.sum("event_count").alias("event_count"))
    )


def _count_late_events(
    events: DataFrame,
    windows: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``late_count`` per setting. Only events that are late under some setting fan out."""
    fired = windows.filter(F.col(FIRE_AT).isNotNull())
    window_firings = fired.groupBy(*_GRID_KEYS, WINDOW_COL).agg(
        F.min(FIRE_AT).alias("earliest"),
        F.collect_list(F.struct("setting_id", FIRE_AT)).alias("firings"),
    )
    windowed = events.crossJoin(
        maybe_broadcast(fired.select(*_GRID_KEYS).distinct())
    ).withColumn(WINDOW_COL, window_number(F.col("ts_ms"), F.col("window_ms")))
    return (
        Lookup(window_firings, [*_GRID_KEYS, WINDOW_COL], fired.count())
        .join_to(windowed, spread_by="seq", how="inner")
        .filter(_position() > F.col("earliest"))
        .select(_position().alias("position"), F.inline("firings"))
        .groupBy("setting_id")
        .agg(F.count_if(F.col("position") > F.col(FIRE_AT)).alias("late_count"))
    )
