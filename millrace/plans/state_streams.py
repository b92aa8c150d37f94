"""Queries that replay tables through the stateful streaming jobs, with stops and restarts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.integers import truncating_div, widen
from millrace.operators.buffering import LANES
from millrace.operators.rules import emit_at_limit
from millrace.plans.sql_parts import PAIR_AVERAGES_CTE, VALID_READINGS_CTE, pmod
from millrace.plans.state import KEYED_STATE_FLAT_MAP_SQL, RUNNING_SUM_SQL, SUM_LIMIT
from millrace.plans.workspace import Workspace, replay_table, replay_remaining
from millrace.sinks.batches import read_output
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.files import read_lines
from millrace.sources.replay import staged_feed
from millrace.sources.tables import read_table
from millrace.storage import pin
from millrace.streaming import drills
from millrace.streaming.averages import average_job, buffered_average_job
from millrace.streaming.buffering import buffered_sink_job, read_buffered_records
from millrace.streaming.counter import CounterRun, build_uniform_rates
from millrace.streaming.job import StreamJob
from millrace.streaming.keyed_state import keyed_rule_job
from millrace.streaming.latest_totals import record_totals_job
from millrace.streaming.running_totals import running_sum_job
from millrace.streaming.stateful import read_state

_BATCHES_PER_COUNTER_RUN = 2
_BATCHES_PER_PRINTED_LANE = 4
_COUNTER_SHIFTS = 3

_LANED_RECORDS = f"""
laned AS (
    SELECT *, CAST({pmod("seq", 64)} AS INTEGER) AS lane FROM sink_records
), queued AS (
    SELECT *, (row_number() OVER (PARTITION BY lane ORDER BY seq) - 1) // 2 AS flush_no FROM laned
)"""


def stream_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``readings`` and emit the per-key running total for each record."""
    workspace = Workspace(spark, "running-sum")
    replay_table(
        read_table(spark, data_dir, "readings"),
        lambda readings: running_sum_job(
            readings, workspace.output, workspace.checkpoint
        ),
    )
    return read_output(spark, workspace.output)


STREAM_RUNNING_SUM_SQL = RUNNING_SUM_SQL


def stream_keyed_state_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``readings`` through a stateful rule that emits and resets a key's sum at a limit."""
    workspace = Workspace(spark, "keyed-rule")
    rule = emit_at_limit(SUM_LIMIT)
    replay_table(
        read_table(spark, data_dir, "readings"),
        lambda readings: keyed_rule_job(
            readings, "key_id", rule, workspace.output, workspace.checkpoint
        ),
    )
    return read_output(spark, workspace.output)


STREAM_KEYED_STATE_FLAT_MAP_SQL = KEYED_STATE_FLAT_MAP_SQL


def stream_count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``readings`` and emit the integer mean per key over tumbling windows of two rows."""
    workspace = _run_averages_job(spark, data_dir)
    return read_output(spark, f"{workspace.output}/table").select(
        "seq", "key_id", "average"
    )


STREAM_COUNT_WINDOW_AVERAGE_SQL = (
    f"WITH {PAIR_AVERAGES_CTE} SELECT seq, key_id, average FROM averages"
)


def held_average_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state of keys awaiting a second reading from the stopped job's checkpoint."""
    return read_state(spark, _run_averages_job(spark, data_dir).checkpoint)


HELD_AVERAGE_STATE_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT key_id, CAST(1 AS BIGINT) AS held_count, arg_max(amount, seq) AS held_sum
FROM usable GROUP BY key_id HAVING count(*) % 2 = 1"""


def count_window_average_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming average with its initial state restored from ``saved_averages``."""
    workspace = _run_averages_job(
        spark, data_dir, read_table(spark, data_dir, "saved_averages")
    )
    return read_output(spark, f"{workspace.output}/table")


COUNT_WINDOW_AVERAGE_RESTORE_SQL = f"""
WITH {VALID_READINGS_CTE}, resumed AS (
    SELECT *, greatest(2 - coalesce(held_count, 0), 1) AS first_due,
           sum(amount) OVER (PARTITION BY key_id ORDER BY seq) + coalesce(held_sum, 0) AS so_far,
           amount + lag(amount) OVER (PARTITION BY key_id ORDER BY seq) AS last_two
    FROM usable LEFT JOIN saved_averages USING (key_id)
)
SELECT seq, key_id,
       CASE WHEN n = first_due THEN n + coalesce(held_count, 0) ELSE 2 END AS reading_count,
       CAST(CASE WHEN n = first_due THEN so_far ELSE last_two END // reading_count AS BIGINT)
           AS average
FROM resumed WHERE n >= first_due AND (n - first_due) % 2 = 0"""


def stream_buffered_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sink_records`` to a buffered sink that flushes only complete pairs per lane."""
    flushed = read_output(spark, _run_buffered_sink(spark, data_dir).output)
    return flushed.select("seq", "lane", "flush_no", "record_key", "amount")


STREAM_BUFFERED_SINK_SQL = f"""
WITH {_LANED_RECORDS}
SELECT seq, lane, flush_no, record_key, amount FROM queued
QUALIFY count(*) OVER (PARTITION BY lane, flush_no) = 2"""


def held_sink_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records buffered but not yet flushed from the stopped sink's checkpoint."""
    buffered = read_buffered_records(
        spark, _run_buffered_sink(spark, data_dir).checkpoint
    )
    return buffered.select("seq", "lane", "record_key", "amount")


HELD_SINK_BUFFERS_SQL = f"""
WITH {_LANED_RECORDS}
SELECT seq, lane, record_key, amount FROM queued
QUALIFY count(*) OVER (PARTITION BY lane, flush_no) = 1"""


def buffered_sink_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the buffered sink with fewer lanes, restoring its state from ``saved_buffers``."""
    workspace = _run_buffered_sink(
        spark, data_dir, read_table(spark, data_dir, "saved_buffers")
    )
    flushed = read_output(spark, workspace.output)
    return flushed.select("lane", "place", "flush_no", "seq", "record_key", "amount")


BUFFERED_SINK_RESTORE_SQL = f"""
WITH saved AS (
    SELECT old_lane, unnest(held) AS record, generate_subscripts(held, 1) AS entry
    FROM saved_buffers
), joined AS (
    SELECT {pmod("old_lane", 64)} AS lane, old_lane, entry, NULL AS seq,
           record.record_key, record.amount
    FROM saved WHERE record IS NOT NULL
    UNION ALL
    SELECT {pmod("seq", 64)}, NULL, NULL, seq, record_key, amount FROM sink_records
), queued AS (
    SELECT *, row_number() OVER (
               PARTITION BY lane ORDER BY old_lane NULLS LAST, entry, seq) - 1 AS place
    FROM joined
)
SELECT CAST(lane AS INTEGER) AS lane, place, place // 2 AS flush_no, seq, record_key, amount
FROM queued QUALIFY count(*) OVER (PARTITION BY lane, flush_no) = 2"""


def stream_average_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the streaming average into the buffered sink; a restart restores the state of both."""
    workspace = Workspace(spark, "buffered-average")
    replay_table(
        read_table(spark, data_dir, "readings"),
        lambda readings: buffered_average_job(
            readings, workspace.output, workspace.checkpoint
        ),
    )
    return read_output(spark, workspace.output).select(
        "seq", "key_id", "average", "lane", "flush_no"
    )


STREAM_AVERAGE_BUFFERED_SQL = f"""
WITH {PAIR_AVERAGES_CTE}, queued AS (
    SELECT seq, key_id, average, CAST({pmod("key_id", 64)} AS INTEGER) AS lane,
           (row_number() OVER (PARTITION BY lane ORDER BY seq) - 1) // 2 AS flush_no
    FROM averages
)
SELECT * FROM queued QUALIFY count(*) OVER (PARTITION BY lane, flush_no) = 2"""


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ``sink_records`` totals after recovery from a cancellation and a crash.

    The job is cancelled after the first input batch. Once resumed, it crashes after upserting the
    second batch's totals but before committing that batch. On the next restart, it reprocesses
    the batch and continues.
    """
    workspace = Workspace(spark, "recovery-drill")
    table = KeyedTable(spark, workspace.output, ["record_key"])
    with staged_feed(
        read_table(spark, data_dir, "sink_records"), F.col("seq")
    ) as source:

        def build_job(totals_table: KeyedTable) -> StreamJob:
            return record_totals_job(source.stream, totals_table, workspace.checkpoint)

        source.deliver()
        build_job(table).catch_up()
        if source.has_more:
            source.deliver()
            drills.crash_after_upsert(spark, table, build_job)
        replay_remaining(source, build_job(table))
    return table.read()


CHECKPOINT_RESUME_SQL = """
SELECT record_key, count(*) AS record_count, CAST(sum(amount) AS BIGINT) AS total,
       max(seq) AS last_seq
FROM sink_records WHERE record_key IS NOT NULL AND amount IS NOT NULL GROUP BY record_key"""


def stream_counter_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 64-lane counter twice; per run, each lane emits one value per ``counter_runs`` row."""
    workspace = Workspace(spark, "counter")
    row_count = read_table(spark, data_dir, "counter_runs").count()
    rates = build_uniform_rates(
        spark, LANES, max(math.ceil(row_count / _BATCHES_PER_COUNTER_RUN), 1)
    )
    for _ in range(2):
        CounterRun(
            rates, workspace.output, workspace.checkpoint, values_per_lane=row_count
        ).run()
    return read_output(spark, workspace.output)


STREAM_COUNTER_RESUME_SQL = """
WITH numbers AS (
    SELECT n, unnest(range(2 * n)) AS counter_value FROM (SELECT count(*) AS n FROM counter_runs)
)
SELECT CAST(unnest(range(64)) AS INTEGER) AS lane, counter_value,
       CASE WHEN counter_value < n THEN 1 ELSE 2 END AS run_no
FROM numbers"""


def stream_counter_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counter once for each third of the ``run_id`` range, rescaling between runs.

    In each run, a lane emits as many values as ``counter_runs`` lists for it in that range. Lanes
    can be added later or skip a run, and each resumes from its own offset.
    """
    workspace = Workspace(spark, "rescaled-counter")
    runs = read_table(spark, data_dir, "counter_runs")
    min_id, max_id = runs.agg(
        F.zeroifnull(F.min("run_id")), F.zeroifnull(F.max("run_id"))
    ).first()
    bucket_width = (max_id - min_id) // _COUNTER_SHIFTS + 1
    for bucket in range(_COUNTER_SHIFTS):
        in_bucket = (
            truncating_div(widen(F.col("run_id")) - min_id, bucket_width) == bucket
        )
        runs_by_lane = runs.filter(in_bucket & (F.col("emitted") > 0)).groupBy(
            F.col("lane_id").alias("lane")
        )
        rates = runs_by_lane.agg(F.sum("emitted").alias("pace"))
        CounterRun(rates, workspace.output, workspace.checkpoint).drain()
    return read_output(spark, workspace.output)


STREAM_COUNTER_RESCALE_SQL = """
WITH shifts AS (
    SELECT lane_id AS lane, emitted,
           (run_id - min(run_id) OVER ()) // ((max(run_id) OVER () - min(run_id) OVER ()) // 3 + 1)
               AS shift
    FROM counter_runs
)
SELECT lane, row_number() OVER (PARTITION BY lane ORDER BY shift) - 1 AS counter_value,
       CAST(shift + 1 AS INTEGER) AS run_no
FROM (SELECT *, unnest(range(emitted)) FROM shifts)"""


def stream_counter_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value's occurrences in the text output of a counter with uneven lane lengths.

    A lane's length is its total ``emitted`` in ``counter_runs``. The job is cancelled mid-run and
    resumed.
    """
    workspace = Workspace(spark, "printed-counter")
    text_dir = workspace.folder("printed")
    lane_length = F.sum(F.greatest("emitted", F.lit(0)))
    rate = F.ceil(lane_length / _BATCHES_PER_PRINTED_LANE).alias("pace")
    runs = read_table(spark, data_dir, "counter_runs")
    lanes = pin(
        runs.groupBy(F.col("lane_id").alias("lane")).agg(
            rate, lane_length.alias("length")
        )
    )

    def build_counter_run() -> CounterRun:
        return CounterRun(
            lanes, workspace.output, workspace.checkpoint, printed=text_dir
        )

    drills.cancel_mid_run(build_counter_run(), after_batches=1)
    build_counter_run().run()
    return read_lines(spark, text_dir).groupBy("line").agg(F.count("*").alias("copies"))


STREAM_COUNTER_TO_TEXT_SQL = """
WITH lanes AS (
    SELECT CAST(sum(emitted) AS BIGINT) AS n FROM counter_runs WHERE emitted > 0 GROUP BY lane_id
)
SELECT CAST(value AS VARCHAR) AS line, count(*) AS copies
FROM (SELECT unnest(range(n)) AS value FROM lanes) GROUP BY ALL"""


def stream_counter_free_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a counter twice, cancelling each run at an arbitrary point.

    Every 200 ms, each lane in ``counter_runs`` emits as many values as its mean run length. The
    final offsets are nondeterministic, but each lane's values have no gaps or duplicates.
    """
    workspace = Workspace(spark, "free-counter")
    rate = F.greatest(F.ceil(F.avg("emitted")), F.lit(1)).alias("pace")
    runs = read_table(spark, data_dir, "counter_runs")
    rates = pin(runs.groupBy(F.col("lane_id").alias("lane")).agg(rate))
    for _ in range(2):
        job = CounterRun(
            rates, workspace.output, workspace.checkpoint, free_running=True
        )
        drills.cancel_mid_run(job, after_batches=_BATCHES_PER_COUNTER_RUN)
    return read_output(spark, workspace.output)


def _run_averages_job(
    spark: SparkSession, data_dir: str, saved: DataFrame | None = None
) -> Workspace:
    workspace = Workspace(spark, "averages")
    replay_table(
        read_table(spark, data_dir, "readings"),
        lambda readings: average_job(
            readings, workspace.output, workspace.checkpoint, saved=saved
        ),
    )
    return workspace


def _run_buffered_sink(
    spark: SparkSession, data_dir: str, saved: DataFrame | None = None
) -> Workspace:
    workspace = Workspace(spark, "buffered-sink")
    replay_table(
        read_table(spark, data_dir, "sink_records"),
        lambda records: buffered_sink_job(
            records, workspace.output, workspace.checkpoint, saved=saved
        ),
    )
    return workspace
