"""Tests that jobs reject input and settings incompatible with their checkpointed state."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.text import normalized_words, verbatim_words
from millrace.operators.rules import emit_at_limit
from millrace.operators.watermarks import bounded, punctuated
from millrace.plans.state_streams import checkpoint_resume
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.averages import average_job
from millrace.streaming.buffering import buffered_sink_job
from millrace.streaming.drills import crash_after_upsert
from millrace.streaming.event_windows import EventWindows
from millrace.streaming.keyed_state import keyed_rule_job
from millrace.streaming.latest_totals import word_totals_job
from millrace.streaming.running_totals import running_sum_job, word_count_job
from millrace.streaming.trace import trace_job
from millrace.streaming.window_jobs import event_windows_job
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import EVENTS_SCHEMA, StreamInputDir

COMBINED_SCHEMA = f"{EVENTS_SCHEMA}, key_id bigint, amount bigint, line string"


def windows(stream, output, checkpoint, policy=None):
    return event_windows_job(
        stream, EventWindows(10, policy or bounded()), output, checkpoint
    )


def trace(stream, output, checkpoint, policy=None):
    return trace_job(stream, policy or bounded(), output, checkpoint)


def rule(stream, output, checkpoint):
    return keyed_rule_job(stream, "key_id", emit_at_limit(9), output, checkpoint)


def word_totals(stream, output, checkpoint, tokenizer):
    table = KeyedTable(stream.sparkSession, output, ["word"])
    return word_totals_job(stream, table, checkpoint, tokenizer)


@pytest.mark.parametrize(
    "make_job",
    [
        running_sum_job,
        word_count_job,
        average_job,
        buffered_sink_job,
        rule,
        windows,
        trace,
    ],
)
def test_rejects_out_of_order_input_file(spark, tmp_path, output, checkpoint, make_job):
    input_dir = StreamInputDir(spark, tmp_path, COMBINED_SCHEMA)
    input_dir.feed(
        make_job(input_dir.stream, output, checkpoint), [(5, 0, "a", 7, 10, "a")]
    )
    with pytest.raises(StreamingQueryException, match="position 1 comes after 5"):
        input_dir.feed(
            make_job(input_dir.stream, output, checkpoint), [(1, 0, "a", 7, 1, "a")]
        )


@pytest.mark.parametrize(
    ("make_job", "first", "second"),
    [
        (windows, bounded, punctuated),
        (windows, bounded, lambda: bounded(1)),
        (windows, punctuated, lambda: punctuated(["a"])),
        (trace, bounded, lambda: bounded(1)),
        (word_count_job, lambda: verbatim_words, lambda: normalized_words),
        (word_totals, lambda: verbatim_words, lambda: normalized_words),
        (average_job, lambda: 2, lambda: 3),
    ],
)
def test_rejects_changed_settings_on_restart(
    spark, tmp_path, output, checkpoint, make_job, first, second
):
    stream = StreamInputDir(spark, tmp_path, COMBINED_SCHEMA).stream
    for _ in range(2):
        make_job(stream, output, checkpoint, first()).drain()
    with pytest.raises(ValueError, match="was written with"):
        make_job(stream, output, checkpoint, second()).drain()


def test_checkpoint_resume_crashes_once_and_retries_failed_batch(
    spark, tmp_path, monkeypatch
):
    original_upsert, versions = KeyedTable.upsert, []

    def upsert_spy(table, changes, version):
        versions.append(version)
        original_upsert(table, changes, version)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    checkpoint_resume(spark, str(write_tables(tmp_path, generate_edge_case_tables())))
    assert versions == [0, 1, 1, 2]


def test_crash_injection_raises_when_no_batch_runs(spark, tmp_path, output, checkpoint):
    stream = StreamInputDir(spark, tmp_path, COMBINED_SCHEMA).stream
    table = KeyedTable(spark, output, ["word"])
    with pytest.raises(RuntimeError, match="no batch to crash in"):
        crash_after_upsert(
            spark, table, lambda totals: word_totals_job(stream, totals, checkpoint)
        )
