"""Queries over stored events: parsing, windows and replays under each watermark policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.integers import exact_sum
from millrace.jobs.event_archive import recount_windows, validate_lines
from millrace.jobs.late_repair import PublishedCounts
from millrace.operators import firing, watermarks
from millrace.operators.events import OK, select_valid_events, parse_event_lines
from millrace.operators.watermarks import WINDOW_MS, WatermarkPolicy
from millrace.operators.windows import (
    estimate_keys_per_window,
    event_count,
    aggregate_tumbling_windows,
)
from millrace.plans.sql_parts import (
    DELAY_FIRE_CONDITION,
    MARKER_FIRE_CONDITION,
    FIRED_WINDOWS_CTE,
    PARSED_LINES_CTE,
    build_replay_cte,
    build_periodic_watermark_cte,
    build_arrivals_cte,
)
from millrace.plans.workspace import Workspace, read_events
from millrace.sources.tables import read_table


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``event_lines`` into a typed table and a quarantine, and return each line's status."""
    workspace = Workspace(spark, "parsed-events")
    validate_lines(
        read_table(spark, data_dir, "event_lines"),
        workspace.output,
        workspace.quarantine,
    )
    valid_df = spark.read.parquet(workspace.output).select(
        "seq", F.lit(OK).alias("status"), "ts_ms", "event_key"
    )
    invalid_df = spark.read.parquet(workspace.quarantine).select(
        "seq", F.col("reason").alias("status")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


PARSE_EVENTS_SQL = (
    f"WITH {PARSED_LINES_CTE} SELECT seq, status, ts_ms, event_key FROM parsed"
)


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount ``event_lines`` per key and ten-second window, including late events."""
    workspace = Workspace(spark, "recount")
    recount_windows(
        read_table(spark, data_dir, "event_lines"),
        workspace.output,
        workspace.quarantine,
    )
    return spark.read.parquet(workspace.output)


TUMBLING_COUNT_SQL = f"""
WITH {PARSED_LINES_CTE}, {build_arrivals_cte("parsed")}
SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count
FROM arrivals GROUP BY ALL"""


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and exact sum of ``amount`` per key and ten-second window."""
    total = exact_sum(F.col("amount")).alias("total")
    events = read_events(spark, data_dir)
    return aggregate_tumbling_windows(
        events, "event_key", "ts_ms", WINDOW_MS, event_count(), total
    )


TUMBLING_SUM_SQL = f"""
WITH {build_arrivals_cte("timed_events")}
SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count,
       CAST(sum(amount) AS BIGINT) AS total
FROM arrivals GROUP BY ALL"""


def approx_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys in each ten-second window of ``event_lines``."""
    events = select_valid_events(
        parse_event_lines(read_table(spark, data_dir, "event_lines"))
    )
    return estimate_keys_per_window(events, WINDOW_MS)


def bounded_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts a streaming job with a three-second watermark delay would emit, and when."""
    return _count_windows_with_policy(watermarks.bounded(), spark, data_dir)


BOUNDED_WATERMARK_WINDOWS_SQL = (
    f"WITH {build_replay_cte('timed_events')} SELECT * FROM fired"
)


def periodic_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts with a watermark emitted every 200 ms of arrival time."""
    return _count_windows_with_policy(watermarks.periodic(), spark, data_dir)


PERIODIC_WATERMARK_WINDOWS_SQL = (
    f"WITH {build_periodic_watermark_cte('timed_events')} SELECT * FROM fired"
)


def punctuated_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts with a watermark advanced only by the marker keys ``a`` and ``b``."""
    return _count_windows_with_policy(watermarks.punctuated(), spark, data_dir)


PUNCTUATED_WATERMARK_WINDOWS_SQL = f"WITH {build_replay_cte('timed_events', MARKER_FIRE_CONDITION)} SELECT * FROM fired"


def custom_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts with a custom watermark policy that caps event time at arrival time."""
    return _count_windows_with_policy(watermarks.capped_by_arrival(), spark, data_dir)


CUSTOM_WATERMARK_WINDOWS_SQL = f"""
WITH {build_replay_cte("timed_events", "least(e.ts_ms, e.received_ms) - 3001 >= w.window_end_ms - 1")}
SELECT * FROM fired"""


def merged_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts over multiple feeds using the minimum watermark across them."""
    policy = watermarks.bounded()
    events = firing.replay_merged_inputs(
        read_events(spark, data_dir), WINDOW_MS, policy, "feed"
    )
    return firing.fired_counts(events, WINDOW_MS, policy)


MERGED_WATERMARK_WINDOWS_SQL = f"""
WITH {build_arrivals_cte("timed_events")}, passed AS (
    SELECT w.window_end_ms, e.feed, min(e.seq) AS seq
    FROM (SELECT DISTINCT window_end_ms FROM arrivals) w JOIN arrivals e ON {DELAY_FIRE_CONDITION}
    GROUP BY ALL
), firings AS (
    SELECT window_end_ms, max(seq) AS fire_seq FROM passed
    GROUP BY window_end_ms HAVING count(*) = (SELECT count(DISTINCT feed) FROM arrivals)
), {FIRED_WINDOWS_CTE}
SELECT * FROM fired"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dropped as late with a three-second watermark delay."""
    events = firing.replay_events(
        read_events(spark, data_dir), WINDOW_MS, watermarks.bounded()
    )
    return firing.select_late_events(events, WINDOW_MS).withColumnRenamed(
        firing.FIRE_AT, "fire_seq"
    )


LATE_EVENTS_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT seq, event_key, ts_ms, window_start_ms, fire_seq FROM replayed WHERE seq > fire_seq"""


def late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time counts, merge in the late events, and return the repaired table."""
    published = PublishedCounts(spark, Workspace(spark, "late-repair").output)
    published.publish(read_events(spark, data_dir), WINDOW_MS, watermarks.bounded())
    published.merge_late_events()
    return published.counts.read()


LATE_EVENT_REPAIR_SQL = f"""
WITH {build_replay_cte("timed_events")}
SELECT window_start_ms, event_key,
       count(*) FILTER (seq <= fire_seq) AS published_count, count(*) AS event_count
FROM replayed WHERE fire_seq IS NOT NULL GROUP BY ALL"""


def _count_windows_with_policy(
    policy: WatermarkPolicy, spark: SparkSession, data_dir: str
) -> DataFrame:
    return firing.count_fired_windows(read_events(spark, data_dir), WINDOW_MS, policy)
