"""Queries that run the keyed and buffering operators over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.buffered_export import export_full_groups
from millrace.operators import aggregate, averages
from millrace.operators.keyed_state import keyed_flat_map
from millrace.operators.rules import emit_at_limit
from millrace.plans.sql_parts import PAIR_AVERAGES_CTE, VALID_READINGS_CTE
from millrace.plans.workspace import Workspace
from millrace.sources.counter import generate_counter_values
from millrace.sources.tables import read_table

SUM_LIMIT = 10_000


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in ``sink_records`` by key."""
    records = read_table(spark, data_dir, "sink_records")
    return aggregate.grouped_sum(records, "record_key", "amount")


GROUPED_SUM_SQL = """
SELECT record_key, CAST(sum(amount) AS BIGINT) AS total FROM sink_records
WHERE record_key IS NOT NULL AND amount IS NOT NULL GROUP BY record_key"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-key running total for each row of ``readings``."""
    return aggregate.running_sum(
        read_table(spark, data_dir, "readings"), "key_id", "amount"
    )


RUNNING_SUM_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, key_id,
       CAST(sum(amount) OVER (PARTITION BY key_id ORDER BY seq) AS BIGINT) AS running_total
FROM usable"""


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer mean of ``readings`` per key over tumbling windows of two rows."""
    return averages.count_window_average(read_table(spark, data_dir, "readings"))


COUNT_WINDOW_AVERAGE_SQL = f"""
WITH {PAIR_AVERAGES_CTE} SELECT key_id, group_no, seq AS last_seq, average FROM averages"""


def keyed_state_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stateful rule to ``readings``: emit and reset when a key's sum reaches a limit."""
    readings = read_table(spark, data_dir, "readings")
    return keyed_flat_map(readings, "key_id", emit_at_limit(SUM_LIMIT))


KEYED_STATE_FLAT_MAP_SQL = f"""
WITH RECURSIVE {VALID_READINGS_CTE}, steps AS (
    SELECT seq, key_id, n, CAST(1 AS BIGINT) AS reading_count, amount AS total
    FROM usable WHERE n = 1
    UNION ALL
    SELECT u.seq, u.key_id, u.n,
           CASE WHEN abs(s.total) >= 10000 THEN 0 ELSE s.reading_count END + 1,
           CASE WHEN abs(s.total) >= 10000 THEN 0 ELSE s.total END + u.amount
    FROM steps s JOIN usable u ON u.key_id = s.key_id AND u.n = s.n + 1
)
SELECT seq, key_id, reading_count, total FROM steps WHERE abs(total) >= 10000"""


def buffered_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute ``sink_records`` round-robin over 64 lanes; write each lane's complete pairs."""
    records = read_table(spark, data_dir, "sink_records")
    flushed = export_full_groups(records, Workspace(spark, "buffered-export").output)
    return flushed.select("seq", "lane", "flush_no", "record_key", "amount")


BUFFERED_SINK_SQL = """
SELECT seq, CAST(turn % 64 AS INTEGER) AS lane, turn // 128 AS flush_no, record_key, amount
FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS turn FROM sink_records)
QUALIFY count(*) OVER (PARTITION BY lane, flush_no) = 2"""


def counter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the counter values for each lane and run in ``counter_runs``."""
    return generate_counter_values(read_table(spark, data_dir, "counter_runs"))


COUNTER_SOURCE_SQL = """
SELECT lane_id, row_number() OVER (PARTITION BY lane_id ORDER BY run_id) - 1 AS counter_value,
       run_id
FROM (SELECT lane_id, run_id, unnest(range(emitted)) FROM counter_runs WHERE emitted > 0)"""
