"""Tests for count-window averages."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.operators.averages import (
    count_window_average,
    average_complete_groups,
    group_readings,
)
from millrace.operators.keyed_state import keyed_flat_map
from millrace.operators.rules import mean_of_every
from millrace.session import STATE_SHARDS_CONF
from millrace.sinks.batches import read_output
from millrace.sources.tables import SCHEMAS
from millrace.streaming.averages import average_job, buffered_average_job
from millrace.streaming.buffering import buffer_batch, read_buffered_records
from millrace.streaming.stateful import read_state
from tests.support import (
    StreamInputDir,
    to_multiset,
    crash_before_commit,
    delete_last_commit,
    numbered,
    table,
    read_sorted_lines,
)

READINGS_SCHEMA = SCHEMAS["readings"]


def test_average_truncates_toward_zero_and_skips_incomplete_groups(spark):
    rows = numbered(
        [(1, 3), (1, 5), (2, -3), (1, None), (1, 7), (1, 4), (2, -4), (1, 2)]
    )
    assert to_multiset(
        count_window_average(table(spark, rows, READINGS_SCHEMA))
    ) == to_multiset([(1, 0, 1, 4), (1, 1, 5, 5), (2, 0, 6, -3)])


@given(amounts=st.lists(st.integers(-50, 50), min_size=20), size=st.integers(1, 9))
def test_groups_of_any_size_span_hot_key_blocks(crowded, amounts, size):
    readings_df = table(
        crowded, numbered((1, amount) for amount in amounts), READINGS_SCHEMA
    )
    assert to_multiset(count_window_average(readings_df, size)) == to_multiset(
        (1, end // size - 1, end - 1, int(sum(amounts[end - size : end]) / size))
        for end in range(size, len(amounts) + 1, size)
    )


def test_keyed_flat_map_matches_count_window_average(spark):
    rows = numbered((n % 2, (-1) ** (n // 5) * (2**55 + n * n)) for n in range(40))
    readings_df = table(spark, rows, READINGS_SCHEMA)
    assert to_multiset(
        keyed_flat_map(readings_df, "key_id", mean_of_every(3))
    ) == to_multiset(
        count_window_average(readings_df, 3).select("last_seq", "key_id", "average")
    )


def test_rejects_group_size_below_one(spark, tmp_path, output, checkpoint):
    with pytest.raises(ValueError, match="size"):
        count_window_average(table(spark, [], READINGS_SCHEMA), 0)
    with pytest.raises(ValueError, match="size"):
        average_job(
            StreamInputDir(spark, tmp_path, READINGS_SCHEMA).stream,
            output,
            checkpoint,
            0,
        )


def test_recovers_partial_groups_after_crash(spark, tmp_path, output, checkpoint):
    source = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)
    job = average_job(source.stream, output, checkpoint)
    source.feed(job, numbered([(1, 3), (1, 5), (1, 7), (2, 1), (2, 1)]))
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset([(1, 1, 7)])

    source.add(numbered([(1, 4), (3, 2)], first=10))
    crash_before_commit(job)
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset([(1, 1, 7)])

    average_job(source.stream, output, checkpoint).drain()
    assert read_sorted_lines(f"{output}/lines") == ["(1,4)", "(1,5)", "(2,1)"]
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset([(3, 1, 2)])


def test_saved_state_loads_once_and_emits_only_on_new_input(
    spark, tmp_path, output, checkpoint
):
    source = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)
    saved_df = table(
        spark, [(1, 3, 30), (2, 4, 8), (3, 0, 0)], SCHEMAS["saved_averages"]
    )
    for rows in ([(0, 1, 10)], [(1, 1, 5)]):
        source.feed(
            average_job(source.stream, output, checkpoint, saved=saved_df), rows
        )
    assert to_multiset(read_output(spark, f"{output}/table")) == to_multiset(
        [(0, 1, 4, 10)]
    )
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset(
        [(1, 1, 5), (2, 4, 8), (3, 0, 0)]
    )


def test_small_batch_accesses_only_affected_state_shards(
    spark, tmp_path, output, checkpoint
):
    session, num_keys = spark.newSession(), 70_000
    provider_conf = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(provider_conf, spark.conf.get(provider_conf))
    session.conf.set(STATE_SHARDS_CONF, 100)
    saved_df = session.range(num_keys).selectExpr(
        "id AS key_id", "1L AS held_count", "id AS held_sum"
    )
    source = StreamInputDir(session, tmp_path, READINGS_SCHEMA)
    job = average_job(source.stream, output, checkpoint, saved=saved_df)
    source.feed(job, numbered([(10, 0), (20, 0), (20, 7), (-1, 5)]))

    source.add([(9, 10, 3), (10, -1, 1)])
    query = job.start()
    query.processAllAvailable()
    query.stop()
    operators = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert [operator.numRowsTotal for operator in operators] == [300, 300]
    assert [operator.numRowsUpdated for operator in operators] == [0, 2]
    assert all(operator.customMetrics["rocksdbGetCount"] <= 4 for operator in operators)

    assert read_sorted_lines(f"{output}/lines") == ["(-1,3)", "(10,5)", "(20,10)"]
    state_df = read_state(session, checkpoint)
    assert state_df.count() == num_keys
    assert to_multiset(state_df.exceptAll(saved_df)) == to_multiset(
        [(10, 1, 3), (20, 1, 7)]
    )


def test_supports_custom_key_and_value_columns(spark, tmp_path, output, checkpoint):
    rows = numbered([("x", 1), ("y", 5), ("x", 4)])
    schema = "seq bigint, meter string, watts int"
    columns = {"key": "meter", "value": "watts"}
    assert to_multiset(
        count_window_average(table(spark, rows, schema), **columns)
    ) == to_multiset([("x", 0, 2, 2)])
    source = StreamInputDir(spark, tmp_path, schema)
    source.feed(average_job(source.stream, output, checkpoint, **columns), rows)
    assert read_sorted_lines(f"{output}/lines") == ["(x,2)"]


def test_skips_buffering_for_empty_batches(spark, tmp_path, output, checkpoint):
    source = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)
    job = buffered_average_job(source.stream, output, checkpoint, lanes=1)
    with patch(
        "millrace.streaming.averages.buffer_batch", wraps=buffer_batch
    ) as buffer_spy:
        source.feed(
            job, numbered([(1, 2), (1, 4), (2, 1), (2, 1), (3, 5), (3, 7), (1, 9)])
        )
        delete_last_commit(checkpoint)
        source.feed(job, [], [])
        assert to_multiset(
            read_buffered_records(spark, checkpoint).select("seq", "place")
        ) == to_multiset([(5, 2)])
        source.feed(job, [(7, 1, 1)])

    assert to_multiset(
        read_output(spark, output).select("seq", "average", "flush_no")
    ) == to_multiset([(1, 3, 0), (3, 1, 0), (5, 6, 1), (7, 5, 1)])
    assert read_buffered_records(spark, checkpoint).isEmpty()
    assert [call.args[0].tallies["records"] for call in buffer_spy.call_args_list] == [
        7,
        1,
    ]


def test_buffered_average_handles_empty_batches_nulls_and_duplicates(
    spark, tmp_path, output, checkpoint
):
    source = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)
    job = buffered_average_job(source.stream, output, checkpoint)
    source.feed(job, [])
    assert read_output(spark, output).isEmpty()

    source.feed(job, [(0, -1, 3)] * 2, [(1, None, 8), (2, -1, None)], [(3, 63, -5)] * 2)
    flushed_df = read_output(spark, output).select(
        "seq", "key_id", "average", "lane", "flush_no"
    )
    assert to_multiset(flushed_df) == to_multiset(
        [(0, -1, 3, 63, 0), (3, 63, -5, 63, 0)]
    )


def test_groups_batch_in_one_scan_without_reparsing_state(
    spark, tmp_path, output, checkpoint, capsys
):
    def group_and_explain(*args):
        groups_df = group_readings(*args)
        groups_df.explain()
        return groups_df

    source = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)
    saved_df = table(spark, [(1, 1, 3)], SCHEMAS["saved_averages"])
    with patch("millrace.streaming.averages.group_readings", group_and_explain):
        source.feed(
            average_job(source.stream, output, checkpoint, saved=saved_df), [(0, 1, 5)]
        )
    plan = capsys.readouterr().out
    assert read_sorted_lines(f"{output}/lines") == ["(1,4)"]
    assert plan.count("InMemoryTableScan") == 1
    assert "from_json" not in plan


def test_handles_nulls_in_saved_state_with_null_and_duplicate_readings(
    any_session, tmp_path, output, checkpoint
):
    unchanged_groups = [(None, 1, 9), (3, 1, None), (4, None, None)]
    groups = [(1, 1, None), (2, None, 6), (5, 1, 100), *unchanged_groups]
    saved_df = table(any_session, groups, SCHEMAS["saved_averages"])
    rows = numbered([(None, 1), (1, 8), (2, 4), (3, None), (4, None), *[(5, 2)] * 21])
    rows += [(30, 6, -7)] * 2
    expected = [(1, 1, 2, 4), (5, 5, 2, 51), (30, 6, 2, -7)]
    expected += [(seq, 5, 2, 2) for seq in range(7, 26, 2)]

    source = StreamInputDir(any_session, tmp_path, READINGS_SCHEMA)
    source.feed(
        average_job(source.stream, output, checkpoint, saved=saved_df), [], rows
    )
    assert to_multiset(read_output(any_session, f"{output}/table")) == to_multiset(
        expected
    )
    assert to_multiset(read_state(any_session, checkpoint)) == to_multiset(
        [(2, 1, 10), *unchanged_groups]
    )

    batch_groups_df = group_readings(
        table(any_session, rows, READINGS_SCHEMA), 2, saved_df
    )
    assert to_multiset(
        average_complete_groups(batch_groups_df).drop("group_no")
    ) == to_multiset(expected)
