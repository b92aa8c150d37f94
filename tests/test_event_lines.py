"""Tests for parsing raw event lines. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from millrace.functions.integers import LONG_MAX, LONG_MIN
from millrace.jobs.event_archive import recount_windows, validate_lines
from millrace.operators.events import select_valid_events, parse_event_lines
from tests.support import to_multiset, numbered, table

LINES_SCHEMA = "seq bigint, line string"

VALID_LINES = {
    "10000 a": (10000, "a"),
    "+10000 a": (10000, "a"),
    "10000 a extra": (10000, "a"),
    "10000 a  ": (10000, "a"),
    "10000  a": (10000, ""),
    "-0000000000000000000000007 a\tb": (-7, "a\tb"),
    f"{LONG_MAX} a": (LONG_MAX, "a"),
    f"{LONG_MIN} a": (LONG_MIN, "a"),
}
MISSING_KEY_LINES = ["10000", "10000 ", "10000   "]
INVALID_TIME_LINES = [
    None,
    "",
    " ",
    " 1 a",
    "1.5 a",
    "\t5 a",
    "5\n a",
    "5\ta",
    "+ a",
    "٥ a",
    f"{2**63} a",
]


def test_assigns_parse_status_to_each_line(spark):
    expected = numbered(
        [(line, "ok", *event) for line, event in VALID_LINES.items()]
        + [(line, "no_key", None, None) for line in MISSING_KEY_LINES]
        + [(line, "bad_timestamp", None, None) for line in INVALID_TIME_LINES]
    )
    lines_df = table(spark, [row[:2] for row in expected], LINES_SCHEMA)
    assert to_multiset(parse_event_lines(lines_df)) == to_multiset(expected)


def test_strict_mode_accepts_valid_lines(spark):
    parsed_df = parse_event_lines(table(spark, [(1, "5 a")], LINES_SCHEMA), strict=True)
    assert to_multiset(select_valid_events(parsed_df)) == to_multiset([(1, 5, "a")])


def test_strict_mode_fails_on_malformed_line(spark, output, quarantine):
    lines_df = table(spark, [(1, "5 a"), (2, "5")], LINES_SCHEMA)
    with pytest.raises(Exception, match="bad event line at seq 2: no_key"):
        validate_lines(lines_df, output, quarantine, strict=True)


def test_recount_quarantines_malformed_lines_and_counts_all_events(
    spark, output, quarantine
):
    lines_df = table(
        spark,
        numbered([("50000 a",), ("-1 a",), ("x a",), ("-10000 a",)]),
        LINES_SCHEMA,
    )
    recount_windows(lines_df, output, quarantine)
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [(50000, 60000, "a", 1), (-10000, 0, "a", 2)]
    )
    assert to_multiset(spark.read.parquet(quarantine)) == to_multiset(
        [(2, "bad_timestamp", "x a")]
    )
