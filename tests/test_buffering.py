"""Tests for the buffered sink."""

from __future__ import annotations

import pytest

from millrace.jobs.buffered_export import export_full_groups
from millrace.operators.buffering import assign_round_robin
from millrace.sinks.batches import read_output
from millrace.sources.tables import SCHEMAS
from millrace.streaming.buffering import buffered_sink_job, read_buffered_records
from tests.support import StreamInputDir, to_multiset, delete_last_commit, table

RECORDS_SCHEMA = SCHEMAS["sink_records"]


def keys(df) -> str:
    return "".join(sorted(row.record_key for row in df.collect()))


@pytest.mark.parametrize(
    ("lanes", "released", "held"), [(1, "12", "3"), (2, "13", "2"), (3, "", "123")]
)
def test_flushes_only_full_groups(spark, output, lanes, released, held):
    records_df = table(
        spark, [(10, "1", 1), (40, "2", 2), (41, "3", 3)], RECORDS_SCHEMA
    )
    assert keys(export_full_groups(records_df, output, lanes, threshold=2)) == released
    assert keys(spark.read.parquet(f"{output}/status=held")) == held


@pytest.mark.parametrize(("lanes", "threshold"), [(3, 1), (3, 4), (7, 5), (60, 1)])
def test_round_robin_matches_sequential_buffering(crowded, lanes, threshold):
    seqs = [n * n - 100 for n in range(50)]
    expected = []
    for lane in range(lanes):
        lane_seqs = seqs[lane::lanes]
        for flush_no, start in enumerate(range(0, len(lane_seqs), threshold)):
            group = lane_seqs[start : start + threshold]
            expected += [
                (seq, lane, flush_no, len(group) == threshold) for seq in group
            ]
    records_df = table(crowded, [(seq,) for seq in seqs], "seq bigint")
    assert to_multiset(assign_round_robin(records_df, lanes, threshold)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("lanes", "threshold"), [(0, 2), (2, 0)])
def test_rejects_invalid_settings(
    spark, tmp_path, output, checkpoint, lanes, threshold
):
    with pytest.raises(ValueError):
        assign_round_robin(table(spark, [], RECORDS_SCHEMA), lanes, threshold)
    stream_df = StreamInputDir(spark, tmp_path, RECORDS_SCHEMA).stream
    with pytest.raises(ValueError):
        buffered_sink_job(stream_df, output, checkpoint, lanes, threshold)


def test_recovers_buffers_after_cancellation_and_crash(
    spark, tmp_path, output, checkpoint
):
    source = StreamInputDir(spark, tmp_path, RECORDS_SCHEMA)
    job = buffered_sink_job(source.stream, output, checkpoint, lanes=1)
    source.add([(1, "1", 1), (2, "2", 2), (3, "3", 3)])
    query = job.start()
    query.processAllAvailable()
    query.stop()
    assert keys(read_output(spark, output)) == "12"
    assert keys(read_buffered_records(spark, checkpoint)) == "3"

    source.feed(job, [(4, "4", 4)])
    delete_last_commit(checkpoint)
    job.drain()
    assert to_multiset(
        read_output(spark, output).select("record_key", "flush_no")
    ) == to_multiset([("1", 0), ("2", 0), ("3", 1), ("4", 1)])
    assert read_buffered_records(spark, checkpoint).isEmpty()


def test_overfull_saved_buffers_flush_once_without_new_records(
    spark, tmp_path, output, checkpoint
):
    buffers = [
        (3, [("c", 3), None, ("d", 4), ("e", 5)]),
        (1, [("a", 1), ("b", 2)]),
        (0, None),
    ]
    saved_df = table(spark, buffers, SCHEMAS["saved_buffers"])
    source = StreamInputDir(spark, tmp_path, RECORDS_SCHEMA)
    for rows in ([(0, "x", 0)], [(1, "f", 6)]):
        source.feed(
            buffered_sink_job(source.stream, output, checkpoint, 2, saved=saved_df),
            rows,
        )
    flushed_df = read_output(spark, output).select("place", "record_key")
    assert to_multiset(flushed_df) == to_multiset(enumerate("abcdef"))
    assert keys(read_buffered_records(spark, checkpoint)) == "x"
