"""Tests for streaming running sums and word counts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.integers import LONG_MAX, LONG_MIN
from millrace.sinks.batches import QUARANTINE_DIR, read_output
from millrace.sources.files import read_lines
from millrace.sources.tables import SCHEMAS
from millrace.streaming.running_totals import (
    read_held_totals,
    running_sum_job,
    word_count_job,
)
from tests.support import (
    StreamInputDir,
    to_multiset,
    delete_last_commit,
    table,
    read_sorted_lines,
)

LINES_SCHEMA = "seq bigint, line string"


def test_each_occurrence_is_emitted_exactly_once_after_crash(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, LINES_SCHEMA)
    job = word_count_job(input_dir.stream, output, checkpoint)
    input_dir.feed(
        job, [(1, "Mill weir mill"), (2, None)], [(3, "weir"), (4, "race  MILL")]
    )
    delete_last_commit(checkpoint)
    input_dir.feed(job, [(5, "race")])

    counts = sorted(read_output(spark, f"{output}/table").collect())
    assert counts == [
        (1, 0, "mill", 1),
        (1, 1, "weir", 1),
        (1, 2, "mill", 2),
        (3, 0, "weir", 2),
        (4, 0, "race", 1),
        (4, 1, "mill", 3),
        (5, 0, "race", 2),
    ]
    assert read_sorted_lines(f"{output}/lines") == sorted(
        f"({word},{n})" for *_, word, n in counts
    )
    assert to_multiset(read_held_totals(spark, checkpoint)) == to_multiset(
        [("mill", 3), ("weir", 2), ("race", 2)]
    )


def test_initial_totals_are_applied_once_across_restarts(
    spark, tmp_path, output, checkpoint
):
    totals_path = str(tmp_path / "opening")
    table(spark, [("a", 10), ("b", 20)], "word string, total bigint").write.parquet(
        totals_path
    )
    input_dir = StreamInputDir(spark, tmp_path, LINES_SCHEMA)
    for rows in ([(1, "a")], [(2, "b a c")]):
        input_dir.feed(
            word_count_job(
                input_dir.stream, output, checkpoint, opening_totals=totals_path
            ),
            rows,
        )
    assert read_sorted_lines(f"{output}/lines") == [
        "(a,11)",
        "(a,12)",
        "(b,21)",
        "(c,1)",
    ]


def test_initial_totals_with_null_empty_and_duplicate_lines(
    any_session, tmp_path, output, checkpoint
):
    totals_path = str(tmp_path / "opening")
    initial_totals = [("a", 10), ("b", None), (None, 3), ("c", 7)]
    table(any_session, initial_totals, "word string, total bigint").write.parquet(
        totals_path
    )
    seqs = [LONG_MIN, *range(-9, 9), LONG_MAX]
    lines = [(seq, "A a") for seq in seqs] + [
        (20, None),
        (21, ""),
        (22, "b"),
        (22, "b"),
    ]
    input_dir = StreamInputDir(any_session, tmp_path, LINES_SCHEMA)
    input_dir.feed(
        word_count_job(
            input_dir.stream, output, checkpoint, opening_totals=totals_path
        ),
        [],
        lines,
    )

    positions = [(seq, pos) for seq in seqs for pos in range(2)]
    expected_counts = [
        (*position, "a", count) for count, position in enumerate(positions, 11)
    ]
    assert to_multiset(read_output(any_session, f"{output}/table")) == to_multiset(
        [*expected_counts, (22, 0, "b", 1), (22, 0, "b", 2)]
    )


def test_totals_are_exact_within_int64_and_raise_on_overflow(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, SCHEMAS["readings"])
    job = running_sum_job(input_dir.stream, output, checkpoint)
    input_dir.feed(
        job, [(1, 7, LONG_MIN)], [(2, 7, LONG_MAX), (3, 7, LONG_MAX), (4, 7, None)]
    )
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(1, 7, LONG_MIN), (2, 7, -1), (3, 7, LONG_MAX - 1)]
    )
    assert to_multiset(read_held_totals(spark, checkpoint)) == to_multiset(
        [(7, LONG_MAX - 1)]
    )
    with pytest.raises(StreamingQueryException, match="beyond 64 bits"):
        input_dir.feed(job, [(5, 7, 2), (6, 7, -2)])


def test_word_with_newline_is_counted_but_quarantined(
    spark, tmp_path, output, checkpoint
):
    input_dir = StreamInputDir(spark, tmp_path, LINES_SCHEMA)
    job = word_count_job(input_dir.stream, output, checkpoint)
    input_dir.feed(job, [(1, "x\ny c\rd x\ny")])
    delete_last_commit(checkpoint)
    job.drain()
    assert read_output(spark, f"{output}/table").count() == 3
    assert to_multiset(read_lines(spark, f"{output}/lines")) == to_multiset(
        [("(c\rd,1)",)]
    )
    quarantined_df = read_output(spark, f"{output}/lines/{QUARANTINE_DIR}")
    assert to_multiset(quarantined_df) == to_multiset([("x\ny", 1), ("x\ny", 2)])
