"""Tests for shared streaming job behavior: checkpoints, state, replays and scratch space."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.sinks.batches import read_latest_output, read_output
from millrace.sources.files import read_line_stream
from millrace.sources.replay import staged_feed
from millrace.storage import HadoopFileSystem, new_scratch_path, get_shared_root
from millrace.streaming.checkpoint import Checkpoint
from millrace.streaming.frequent_words import frequent_words_job
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.lines import landing_job, numbering_job
from tests.support import (
    StreamInputDir,
    to_multiset,
    delete_last_commit,
    read_sorted_lines,
)

NUMBERS_SCHEMA = "n bigint"


def summing_job(stream, output, checkpoint, fail_after=None, **options):
    """Build a job that emits the running total after each micro-batch."""

    def process_batch(batch):
        total_df = batch.rows.unionByName(batch.carried("sum", NUMBERS_SCHEMA)).agg(
            F.sum("n").alias("n")
        )
        batch.carry("sum", total_df)
        if fail_after == "carry":
            raise RuntimeError("planned failure")
        batch.emit(total_df, output)
        if fail_after == "emit":
            raise RuntimeError("planned failure")

    return BatchwiseJob(stream, checkpoint, process_batch, outputs=[output], **options)


def test_empty_output_is_written_only_for_first_batch(
    spark, tmp_path, output, checkpoint
):
    rows_path = f"{output}/rows"
    lines_path = f"{output}/lines"

    def process_batch(batch):
        batch.emit_lines(
            batch.emit(batch.rows.filter("n > 0").distinct(), rows_path), lines_path
        )

    input_dir = StreamInputDir(spark, tmp_path, NUMBERS_SCHEMA)
    job = BatchwiseJob(input_dir.stream, checkpoint, process_batch, outputs=[output])
    input_dir.feed(job, [(0,)])
    assert read_output(spark, rows_path).columns == ["n"]
    input_dir.feed(job, [(-1,)])
    delete_last_commit(checkpoint)
    input_dir.feed(job, [(2,)], [(-3,)])
    assert (
        sorted(os.listdir(rows_path))
        == sorted(os.listdir(lines_path))
        == ["batch=0", "batch=2"]
    )
    assert to_multiset(read_output(spark, rows_path)) == to_multiset([(2,)])
    assert read_sorted_lines(lines_path) == ["2"]


def test_empty_report_supersedes_previous_report(spark, tmp_path, output, checkpoint):
    input_dir = StreamInputDir(spark, tmp_path, "line string")
    job = frequent_words_job(input_dir.stream, output, checkpoint, one_in=2)
    input_dir.feed(job, [("mill",)])
    assert read_latest_output(spark, output).count() == 1
    input_dir.feed(job, [("weir race",)])
    assert read_latest_output(spark, output).count() == 0


@pytest.mark.parametrize("fail_after", ["carry", "emit"])
def test_failed_batch_retry_is_idempotent(
    spark, tmp_path, output, checkpoint, fail_after
):
    input_dir = StreamInputDir(spark, tmp_path, NUMBERS_SCHEMA)
    input_dir.feed(summing_job(input_dir.stream, output, checkpoint), [(1,)])
    with pytest.raises(StreamingQueryException, match="planned failure"):
        input_dir.feed(
            summing_job(input_dir.stream, output, checkpoint, fail_after), [(10,)]
        )
    assert to_multiset(
        Checkpoint(spark, checkpoint).read_carried("sum")
    ) == to_multiset([(1,)])

    input_dir.feed(summing_job(input_dir.stream, output, checkpoint), [(100,)])
    assert to_multiset(read_output(spark, output)) == to_multiset([(1,), (11,), (111,)])


def test_run_prunes_only_its_own_old_state(spark, tmp_path, output, checkpoint):
    input_dir = StreamInputDir(spark, tmp_path, NUMBERS_SCHEMA)
    input_dir.feed(summing_job(input_dir.stream, output, checkpoint), [(1,)])
    input_dir.feed(
        summing_job(input_dir.stream, output, checkpoint), [(1,)], [(1,)], [(1,)]
    )
    assert HadoopFileSystem(spark, checkpoint).numbered(f"{checkpoint}/carried") == [
        0,
        2,
        3,
    ]


def test_job_unpersists_cache_and_leaves_session_conf_unchanged(
    spark, tmp_path, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, NUMBERS_SCHEMA)
    original_conf = spark.conf.getAll
    cached_dfs = []

    def process_batch(batch):
        cached_dfs.append(batch.cache(batch.rows))

    input_dir.feed(
        BatchwiseJob(input_dir.stream, checkpoint, process_batch, outputs=[]), [(1,)]
    )
    assert [df.storageLevel.useMemory for df in cached_dfs] == [False]
    assert spark.conf.getAll == original_conf


def test_rejects_settings_and_outputs_that_do_not_match_checkpoint(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, NUMBERS_SCHEMA)
    input_dir.feed(
        summing_job(input_dir.stream, output, checkpoint, settings={"size": 1}), [(1,)]
    )
    with pytest.raises(ValueError, match="was written with"):
        summing_job(input_dir.stream, output, checkpoint, settings={"size": 2}).drain()
    with pytest.raises(FileExistsError, match="checkpoint is new"):
        summing_job(input_dir.stream, output, str(tmp_path / "another")).drain()


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def failing_write(staging_path):
        spark.range(3).write.parquet(staging_path)
        raise OSError("planned failure")

    with pytest.raises(OSError):
        HadoopFileSystem(spark, str(tmp_path)).publish(
            str(tmp_path / "target"), failing_write
        )
    assert not list(tmp_path.iterdir())


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    assert new_scratch_path(spark, "x").startswith(get_shared_root(spark))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)

    cluster_session.conf["spark.checkpoint.dir"] = str(tmp_path)
    context.setCheckpointDir = lambda directory: None
    assert get_shared_root(cluster_session) == str(tmp_path)


def test_staged_feed_delivers_all_rows_in_order(spark, checkpoint):
    df = (
        spark.range(900).select((F.col("id") * F.col("id")).alias("seq")).repartition(4)
    )
    batches = []

    def process_batch(batch):
        batches.append(sorted(row.seq for row in batch.rows.collect()))

    with staged_feed(df, F.col("seq")) as feed:
        job = BatchwiseJob(feed.stream, checkpoint, process_batch, outputs=[])
        while feed.has_more:
            feed.deliver()
            job.drain()
    assert sum(batches, []) == [n * n for n in range(900)]
    assert [250 < len(batch) < 350 for batch in batches] == [True] * 3


def test_staged_feed_avoids_small_files_for_unsorted_input(spark, checkpoint):
    df = spark.range(0, 6_400, numPartitions=5).select(
        (F.col("id") * 997 % 6_400).alias("seq")
    )
    counts = []

    def process_batch(batch):
        counts.append(
            batch.rows.agg(
                F.count_distinct("seq"), F.count_distinct("file_path")
            ).first()
        )

    with staged_feed(df, F.col("seq"), delivery_rows=80) as feed:
        while feed.has_more:
            feed.deliver()
        stream = feed.stream.select("seq", "_metadata.file_path")
        BatchwiseJob(stream, checkpoint, process_batch, outputs=[]).drain()
    assert counts == [(6_400, 80)]


def write_file_with_mtime(directory: Path, name: str, text: str, mtime: int) -> None:
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(text.encode())
    os.utime(directory / name, (mtime, mtime))


def test_landing_job_ingests_lines_exactly_once(spark, tmp_path, output, checkpoint):
    text_dir = tmp_path / "texts"
    write_file_with_mtime(text_dir, "one", "a\r\n\nb\rc", 10**9)
    job = landing_job(spark, str(text_dir), output, checkpoint)
    job.drain()
    write_file_with_mtime(text_dir, "much older", "a\n", 100)
    job.drain()
    job.drain()
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [("a",), ("",), ("b\rc",), ("a",)]
    )


def test_lines_are_numbered_in_order_across_splits_files_and_runs(
    any_session, tmp_path, output, checkpoint
):
    text_dir = tmp_path / "texts"
    lines = [f"line {n}" for n in range(400)]
    write_file_with_mtime(text_dir, "z", "\n".join(lines[:300]), 100)
    write_file_with_mtime(text_dir, "b", "\n".join(lines[320:350]), 101)
    write_file_with_mtime(text_dir, "a", "\n".join(lines[300:320]), 101)
    any_session.conf.set("spark.sql.files.maxPartitionBytes", 256)
    try:
        job = numbering_job(
            read_line_stream(any_session, str(text_dir)), output, checkpoint
        )
        job.drain()
        write_file_with_mtime(text_dir, "c", "\n".join(lines[350:]), 102)
        job.drain()
    finally:
        any_session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert to_multiset(
        read_output(any_session, output).select("seq", "line")
    ) == to_multiset(enumerate(lines))


def test_lines_from_non_file_source_are_numbered_in_arrival_order(
    spark, output, checkpoint
):
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=3, numPartitions=1
    )
    lines_df = reader.load().selectExpr(
        "timestamp AS received_at", "string(value) AS line"
    )
    job = numbering_job(lines_df, output, checkpoint, origin=[])
    job.drain()
    job.drain()
    assert to_multiset(read_output(spark, output).select("seq", "line")) == to_multiset(
        enumerate("012345")
    )
