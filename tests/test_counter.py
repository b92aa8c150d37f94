"""Tests for the counter source."""

from __future__ import annotations

import logging
from itertools import pairwise
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from millrace.plans.state_streams import stream_counter_free_running
from millrace.sinks.batches import read_output
from millrace.sources.counter import generate_counter_values
from millrace.sources.tables import SCHEMAS, read_table
from millrace.streaming.counter import CounterRun, build_uniform_rates, read_offsets
from millrace.streaming.drills import cancel_mid_run
from tests.support import to_multiset, delete_last_commit, table


def test_long_run_is_split_across_partitions(spark):
    runs_df = table(
        spark, [(2, 9, 300_000), (1, 9, 5), (3, 9, -1)], SCHEMAS["counter_runs"]
    )
    values_df = generate_counter_values(runs_df)
    run_stats_df = values_df.groupBy("run_id").agg(
        F.min("counter_value"),
        F.max("counter_value"),
        F.count_distinct("counter_value"),
    )
    assert to_multiset(run_stats_df) == to_multiset(
        [(1, 0, 4, 5), (2, 5, 300_004, 300_000)]
    )
    partition_counts_df = values_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(
        F.sum("count"), F.max("count") < 300_000
    ).first() == (300_005, True)


def test_second_run_resumes_from_reported_offsets(spark, caplog, output, checkpoint):
    caplog.set_level(logging.INFO, "millrace")
    CounterRun(
        build_uniform_rates(spark, lanes=2, pace=2),
        output,
        checkpoint,
        values_per_lane=3,
    ).run()
    assert to_multiset(read_offsets(spark, checkpoint)) == to_multiset([(0, 3), (1, 3)])

    CounterRun(
        build_uniform_rates(spark, lanes=2, pace=5),
        output,
        checkpoint,
        values_per_lane=3,
    ).run()
    assert "restored the offsets of 2 lanes: from 3 to 3" in caplog.text
    assert to_multiset(read_output(spark, output)) == to_multiset(
        (lane, value, 1 + value // 3) for lane in range(2) for value in range(6)
    )


def test_batch_replay_at_different_rate_leaves_no_gaps(spark, output, checkpoint):
    first_run = CounterRun(
        build_uniform_rates(spark, lanes=1, pace=2), output, checkpoint
    )
    first_run.drain()
    first_run.drain()
    delete_last_commit(checkpoint)
    CounterRun(
        build_uniform_rates(spark, lanes=1, pace=7),
        output,
        checkpoint,
        values_per_lane=3,
    ).run()
    assert to_multiset(read_output(spark, output)) == to_multiset(
        (0, n, 1 if n < 4 else 2) for n in range(7)
    )


def test_cancelled_lanes_resume_without_gaps_or_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    value_col = F.col("counter_value")
    lane_stats = (
        stream_counter_free_running(spark, data_dir)
        .groupBy("lane")
        .agg(
            F.count("*").alias("values"),
            F.count_distinct(value_col).alias("distinct"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            F.count_if(F.col("run_no") == 1).alias("in_first_run"),
            F.min(F.when(F.col("run_no") == 2, value_col)).alias("resumed_at"),
        )
        .collect()
    )
    input_runs = read_table(spark, data_dir, "counter_runs").collect()
    assert {row.lane for row in lane_stats} == {run.lane_id for run in input_runs}
    assert len({row["values"] for row in lane_stats}) > 1
    for row in lane_stats:
        assert row.lowest == 0
        assert row["values"] == row.distinct == row.highest + 1
        assert row.resumed_at == row.in_first_run > 0
    assert not spark.streams.active


def test_free_running_batch_size_tracks_checkpoint_interval(
    spark, output, checkpoint, record_property
):
    job = CounterRun(
        build_uniform_rates(spark, lanes=1, pace=200),
        output,
        checkpoint,
        free_running=True,
    )
    cancel_mid_run(job, after_batches=12)
    commit_times = [
        Path(checkpoint, "commits", str(batch)).stat().st_mtime
        for batch in range(2, 12)
    ]
    interval_ms = median(
        1000 * (later - earlier) for earlier, later in pairwise(commit_times)
    )
    record_property("save_interval_ms", interval_ms)
    assert 150 < interval_ms < 1_000

    batch_sizes = [
        size
        for _, size in spark.read.parquet(output).groupBy("batch").count().collect()
    ]
    assert len(set(batch_sizes)) > 1
    assert median(batch_sizes) == pytest.approx(interval_ms, rel=0.5)
