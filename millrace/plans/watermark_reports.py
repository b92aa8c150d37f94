"""Queries for monitoring and tuning watermarks over ``timed_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import arrival_model, delay_tuning, watermark_reports
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.events import parse_event_lines
from millrace.operators.watermarks import WINDOW_MS, bounded, periodic, punctuated
from millrace.plans.sql_parts import (
    PARSED_LINES_CTE,
    floor_to_multiple,
    build_replay_cte,
    build_periodic_watermark_cte,
    build_arrivals_cte,
)
from millrace.plans.workspace import Workspace, read_events
from millrace.sources.tables import read_table

_MINUTE_MS = 60_000
_LOSS_TARGETS_PER_MILLE = (50, 20, 10, 5, 2)
_DISORDER_PERCENTS = (50, 90, 99)


def window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each window's triggering event, result latency, and on-time and late event counts."""
    return watermark_reports.describe_firings(
        read_events(spark, data_dir), WINDOW_MS, bounded()
    )


WINDOW_FIRINGS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT e.window_start_ms, e.fire_seq, firing.received_ms - e.window_end_ms AS wait_ms,
       count(*) FILTER (e.fire_seq IS NULL OR e.seq <= e.fire_seq) AS kept_count,
       count(*) FILTER (e.seq > e.fire_seq) AS late_count
FROM replayed e LEFT JOIN arrivals firing ON firing.seq = e.fire_seq GROUP BY ALL"""


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the current watermark under each of the three policies."""
    policies = {
        "bounded_ms": bounded(),
        "punctuated_ms": punctuated(),
        "periodic_ms": periodic(),
    }
    traced = watermark_reports.trace_watermarks(read_events(spark, data_dir), policies)
    return traced.select("seq", "event_key", "ts_ms", *policies)


WATERMARK_TRACE_SQL = f"""
WITH {build_periodic_watermark_cte("timed_events")}
SELECT seq, event_key, ts_ms, max(ts_ms) OVER (ORDER BY seq) - 3001 AS bounded_ms,
       max(CASE WHEN event_key IN ('a', 'b') THEN ts_ms END) OVER (ORDER BY seq) AS punctuated_ms,
       before_ms AS periodic_ms
FROM ticking JOIN ticks USING (tick)"""


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far and how often two watermarks advance per minute, to spot stalls and bursts."""
    policies = {"bounded": bounded(), "punctuated": punctuated()}
    events = read_events(spark, data_dir)
    progress = watermark_reports.summarize_progress(events, policies, _MINUTE_MS)
    return progress.withColumnRenamed("period_start_ms", "minute_start_ms")


WATERMARK_PROGRESS_SQL = f"""
WITH {build_arrivals_cte("timed_events")}, levels AS (
    SELECT seq, {floor_to_multiple("received_ms", 60000)} AS minute_start_ms,
           max(ts_ms) OVER (ORDER BY seq) - 3001 AS delayed,
           max(CASE WHEN event_key IN ('a', 'b') THEN ts_ms END) OVER (ORDER BY seq) AS marked
    FROM arrivals
), steps AS (
    SELECT *, delayed IS DISTINCT FROM lag(delayed) OVER (ORDER BY seq) AS delayed_rose,
           marked IS DISTINCT FROM lag(marked) OVER (ORDER BY seq) AS marked_rose
    FROM levels
)
SELECT minute_start_ms, count(*) AS event_count,
       count(*) FILTER (delayed_rose) AS bounded_advances,
       count(*) FILTER (marked_rose) AS punctuated_advances,
       last(delayed ORDER BY seq) AS bounded_ms, last(marked ORDER BY seq) AS punctuated_ms
FROM steps GROUP BY minute_start_ms"""


def open_window_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (window, key) state entries open and evicted at each firing, for job sizing."""
    return watermark_reports.count_open_counters(
        read_events(spark, data_dir), WINDOW_MS, bounded()
    )


OPEN_WINDOW_COUNTERS_SQL = f"""
WITH {build_replay_cte("timed_events")}, counters AS (
    SELECT min(seq) AS opened, min(fire_seq) AS closed FROM replayed
    WHERE fire_seq IS NULL OR seq <= fire_seq GROUP BY window_start_ms, event_key
)
SELECT fire_seq, count(*) AS open_counters, count(*) FILTER (closed = fire_seq) AS closed_counters
FROM (SELECT DISTINCT closed AS fire_seq FROM counters)
JOIN counters ON opened <= fire_seq AND (closed IS NULL OR closed >= fire_seq)
GROUP BY fire_seq"""


def sender_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ``event_lines`` rows by sender and status to find the sources of data loss."""
    parsed = parse_event_lines(read_table(spark, data_dir, "event_lines"))
    return watermark_reports.count_lines_by_status(
        parsed, WINDOW_MS, bounded(), "sender_id"
    )


SENDER_LOSS_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE}, {build_replay_cte("parsed")}
SELECT p.sender_id, count(*) AS line_count, count(*) FILTER (p.status <> 'ok') AS bad_count,
       count(*) FILTER (seq > fire_seq) AS late_count,
       count(*) FILTER (seq <= fire_seq) AS fired_count,
       count(*) FILTER (p.status = 'ok' AND fire_seq IS NULL) AS pending_count
FROM parsed p LEFT JOIN replayed USING (seq) GROUP BY p.sender_id"""


def watermark_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emitted, late and pending events under each configuration in ``window_settings``."""
    settings = read_table(spark, data_dir, "window_settings")
    return delay_tuning.compare_settings(read_events(spark, data_dir), settings)


WATERMARK_POLICY_COMPARISON_SQL = f"""
WITH {build_arrivals_cte("timed_events")}, checked AS (
    SELECT *, coalesce(window_ms >= 1 AND CASE policy_name
               WHEN 'bounded' THEN delay_ms >= 0
               WHEN 'periodic' THEN delay_ms >= 0 AND tick_ms >= 1
               WHEN 'punctuated' THEN markers IS NOT NULL END, false) AS is_valid
    FROM window_settings
), offers AS (
    SELECT setting_id, {floor_to_multiple("ts_ms", "window_ms")} + window_ms - 1 AS last_ms,
           CASE WHEN policy_name = 'periodic' THEN {floor_to_multiple("received_ms", "tick_ms")}
                ELSE seq END AS moment,
           CASE WHEN policy_name <> 'punctuated' THEN ts_ms - delay_ms - 1
                WHEN list_contains(markers, event_key) THEN ts_ms END AS offer,
           CASE WHEN policy_name = 'periodic' THEN -delay_ms - 1 END AS initial
    FROM arrivals JOIN checked ON is_valid
), outcomes AS (
    SELECT setting_id,
           CASE WHEN greatest(initial, max(offer) OVER earlier) >= last_ms THEN 'late'
                WHEN greatest(initial, max(offer) OVER (PARTITION BY setting_id)) >= last_ms
                THEN 'fired' ELSE 'pending' END AS outcome
    FROM offers
    WINDOW earlier AS (
        PARTITION BY setting_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT setting_id, is_valid,
       CASE WHEN is_valid THEN count(*) FILTER (outcome = 'fired') END AS fired_count,
       CASE WHEN is_valid THEN count(*) FILTER (outcome = 'late') END AS late_count,
       CASE WHEN is_valid THEN count(*) FILTER (outcome = 'pending') END AS pending_count
FROM checked LEFT JOIN outcomes USING (setting_id) GROUP BY setting_id, is_valid"""


def smallest_safe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum watermark delays that drop at most 5%, 2%, 1%, 0.5% and 0.2% of events."""
    events = read_events(spark, data_dir)
    return delay_tuning.find_min_safe_delays(events, WINDOW_MS, _LOSS_TARGETS_PER_MILLE)


SMALLEST_SAFE_DELAY_SQL = f"""
WITH {build_arrivals_cte("timed_events")}, overshoots AS (
    SELECT max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - window_end_ms AS overshoot
    FROM arrivals
), ranked AS (
    SELECT overshoot, row_number() OVER (ORDER BY overshoot DESC) AS place
    FROM overshoots WHERE overshoot >= 0
), delays AS (
    SELECT target_per_mille, coalesce(overshoot + 1, 0) AS delay_ms
    FROM (SELECT unnest([50, 20, 10, 5, 2]) AS target_per_mille, count(*) AS n FROM arrivals)
    LEFT JOIN ranked ON place = target_per_mille * n // 1000 + 1
)
SELECT *, (SELECT count(*) FROM ranked WHERE overshoot >= delay_ms) AS late_count FROM delays"""


def approx_disorder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-feed quantiles of lag behind the max event time, to tune the watermark delay."""
    return delay_tuning.disorder_quantiles(
        read_events(spark, data_dir), "feed", _DISORDER_PERCENTS
    )


def learned_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sender's 90th-percentile lag on the earlier half of events; evaluate on the rest."""
    events = drop_null_rows(read_events(spark, data_dir), "sender_id")
    train_events, test_events = arrival_model.split_in_half(events)
    model_dir = Workspace(spark, "arrival-model").output
    arrival_model.learn_allowed_lateness(train_events).write.parquet(model_dir)
    return arrival_model.evaluate_allowed_lateness(
        spark.read.parquet(model_dir), test_events
    )
