"""End-to-end tests for every CLI command, from input directory to output directory."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.cli import main
from millrace.jobs.word_count import WordCountStore
from millrace.sinks.batches import read_output
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.tables import SCHEMAS
from tests.support import (
    to_arrow_table,
    from_epoch_ms,
    to_multiset,
    numbered,
    read_sorted_lines,
)

IO_ARGS = "--input {in} --output {out}"
STREAM_ARGS = IO_ARGS + " --checkpoint {checkpoint}"


class CliRunner:
    """Run CLI commands, expanding each ``{name}`` placeholder to a path under ``root``."""

    def __init__(self, root: Path) -> None:
        self.root = root
        (root / "in").mkdir()

    def __getitem__(self, name: str) -> str:
        return str(self.root / name)

    def __call__(self, command: str) -> None:
        main([arg.format_map(self) for arg in command.split()])

    def put_text(self, name: str, text: str) -> None:
        (self.root / "in" / name).write_text(text)

    def put_rows(self, table_name: str, rows: list[tuple]) -> None:
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[table_name]),
            self.root / "in" / f"{table_name}.parquet",
        )


@pytest.fixture
def shell(spark, tmp_path) -> CliRunner:
    return CliRunner(tmp_path)


def test_word_count(shell):
    shell.put_text("words.txt", "Mill race  mill\nweir")
    shell(f"word-count {IO_ARGS}")
    shell("word-count --input {in} --output {exact} --tokenizer verbatim")
    assert read_sorted_lines(shell["out"]) == ["(mill,2)", "(race,1)", "(weir,1)"]
    assert read_sorted_lines(shell["exact"]) == [
        "(,1)",
        "(Mill,1)",
        "(mill,1)",
        "(race,1)",
        "(weir,1)",
    ]


def test_merge_word_count(spark, shell):
    shell.put_rows(
        "text_files",
        [
            (1, "f", "x", from_epoch_ms(1), "old"),
            (2, "f", "x", from_epoch_ms(2), "new"),
        ],
    )
    shell(f"merge-word-count {IO_ARGS}")
    assert to_multiset(
        WordCountStore(spark, shell["out"]).totals.read()
    ) == to_multiset([("new", 1)])


def test_record_commands(spark, shell):
    shell.put_rows("sink_records", numbered([("a", 1), ("b", 2), ("c", 3)]))
    shell(f"print-records {IO_ARGS} --quarantine {{aside}} --columns record_key amount")
    assert read_sorted_lines(shell["out"]) == ["(a,1)", "(b,2)", "(c,3)"]
    shell("buffered-sink --input {in} --output {groups} --lanes 2")
    assert to_multiset(
        spark.read.parquet(shell["groups/status=held"]).select("seq")
    ) == to_multiset([(1,)])


def test_archive_commands(spark, shell):
    shell.put_rows(
        "event_lines", [(1, from_epoch_ms(0), 1, "7 a"), (2, from_epoch_ms(0), 1, "7")]
    )
    shell(f"parse-events {IO_ARGS} --quarantine {{bad}}")
    assert to_multiset(
        spark.read.parquet(shell["out"]).select("ts_ms", "event_key")
    ) == to_multiset([(7, "a")])
    shell("recount --input {in} --output {counts} --quarantine {bad2} --window-ms 5")
    assert to_multiset(spark.read.parquet(shell["counts"])) == to_multiset(
        [(5, 10, "a", 1)]
    )


def test_stream_lines(spark, shell):
    shell.put_text("one.txt", "a\nb\n")
    shell(f"stream-lines {STREAM_ARGS} --batch-bytes 100")
    assert to_multiset(spark.read.parquet(shell["out"])) == to_multiset(
        [("a",), ("b",)]
    )


def test_follow_mode_ingests_files_until_stopped(spark, shell):
    spark.streams.resetTerminated()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            shell, f"stream-lines {STREAM_ARGS} --mode follow --interval-ms 10"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            shell.put_text("_partial", "a\n")
            Path(shell["in/_partial"]).rename(shell["in/one.txt"])
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                time.sleep(0.05)
            assert not future.done()
        finally:
            query.stop()
    future.result()
    assert to_multiset(spark.read.parquet(shell["out"])) == to_multiset([("a",)])


def test_stream_word_count_on_plain_text_resumes_from_exported_state(shell):
    shell.put_text("one.txt", "a A\nb")
    shell(f"stream-word-count {STREAM_ARGS} --format text")
    assert read_sorted_lines(shell["out/lines"]) == ["(a,1)", "(a,2)", "(b,1)"]

    shell("export-state --kind totals --checkpoint {checkpoint} --output {totals}")
    shell(
        "stream-word-count --input {in} --output {next} --checkpoint {c2} "
        "--format text --saved {totals}"
    )
    assert read_sorted_lines(shell["next/lines"]) == ["(a,3)", "(a,4)", "(b,2)"]


def test_latest_totals_and_frequent_words(spark, shell):
    shell.put_rows(
        "line_feed", [(1, from_epoch_ms(0), "a b"), (2, from_epoch_ms(0), "A")]
    )
    shell(f"stream-word-totals {STREAM_ARGS}")
    assert to_multiset(KeyedTable(spark, shell["out"], ["word"]).read()) == to_multiset(
        [("a", 2, 2), ("b", 1, 1)]
    )
    shell(
        "stream-frequent-words --input {in} --output {top} --checkpoint {c2} --one-in 2"
    )
    assert to_multiset(read_output(spark, shell["top"])) == to_multiset([("a", 2, 3)])


def test_lists_and_runs_builtin_queries(spark, shell, capsys):
    with pytest.raises(SystemExit):
        shell("query --help")
    assert "smallest_safe_delay" in capsys.readouterr().out
    shell.put_rows("sink_records", numbered([("a", 1), ("a", 2)]))
    shell(f"query grouped_sum {IO_ARGS}")
    assert to_multiset(spark.read.parquet(shell["out"])) == to_multiset([("a", 3)])


def test_stream_windows_on_plain_text(spark, shell):
    command = f"stream-windows {STREAM_ARGS} --quarantine {{bad}} --format text --window-ms 10"
    command += " --policy punctuated --markers m --flush"
    shell.put_text("one.txt", "1 a\n50 a\n2 a\n9 m\n3 a\n")
    shell(command)
    shell.put_text("two.txt", "4 a\nnoise\n51 a\n")
    shell(f"{command} --mode finish")
    assert to_multiset(read_output(spark, shell["out"])) == to_multiset(
        [(0, 10, "a", 2, False), (0, 10, "m", 1, False), (50, 60, "a", 2, True)]
    )
    assert to_multiset(read_output(spark, shell["bad"])) == to_multiset(
        [(6, "bad_timestamp", "noise")]
    )


PRINT_WINDOWS_COMMAND = f"stream-windows {STREAM_ARGS} --quarantine {{bad}} --format text --printed {{printed}}"


@pytest.mark.parametrize("policy", ["bounded", "periodic"])
def test_prints_closed_windows_before_end_of_input(shell, policy):
    command = f"{PRINT_WINDOWS_COMMAND} --policy {policy} --idle-grace-ms 50"
    lines = "10000 a,11000 a,15000 a,16000 b,20000 b,14000 b,22999 a,23000 a"
    shell.put_text("one.txt", lines.replace(",", "\n"))
    shell(command)
    assert read_sorted_lines(shell["printed"]) == ["(a,3)", "(b,2)"]

    shell.put_text("two.txt", "12000 late\n33000 c")
    shell(command)
    assert read_sorted_lines(shell["printed"]) == ["(a,2)", "(a,3)", "(b,1)", "(b,2)"]


def test_punctuated_policy_prints_windows_only_on_marker_events(shell):
    shell.put_text(
        "one.txt", "10000 a\n19999 b\n20000 a\n25000 b\n30000 b\n31000 b\n39999 c"
    )
    shell(f"{PRINT_WINDOWS_COMMAND} --policy punctuated")
    assert read_sorted_lines(shell["printed"]) == ["(a,1)", "(a,1)", "(b,1)", "(b,1)"]
    shell.put_text("two.txt", "40000 a")
    shell(f"{PRINT_WINDOWS_COMMAND} --policy punctuated")
    assert read_sorted_lines(shell["printed"])[4:] == ["(b,2)", "(c,1)"]


def test_numbered_lines_are_valid_input_for_ordered_jobs(shell):
    shell.put_text("one.txt", "b a\na")
    shell(f"stream-numbered-lines {STREAM_ARGS}")
    shell("stream-word-count --input {out} --output {counts} --checkpoint {c2}")
    assert read_sorted_lines(shell["counts/lines"]) == ["(a,1)", "(a,2)", "(b,1)"]


def test_keyed_streams_on_csv(spark, shell):
    shell.put_text("readings.csv", "1,7,3\n2,7,5\n3,7,8\n4,7,1\n")
    shell(f"stream-average {STREAM_ARGS} --format csv --group-size 3")
    assert read_sorted_lines(shell["out/lines"]) == ["(7,5)"]
    shell(
        "stream-running-sum --input {in} --output {sums} --checkpoint {c2} --format csv"
    )
    assert to_multiset(read_output(spark, shell["sums"])) == to_multiset(
        [(1, 7, 3), (2, 7, 8), (3, 7, 16), (4, 7, 17)]
    )


def test_rejects_out_of_order_file_unless_allowed(spark, shell):
    command = f"stream-running-sum {STREAM_ARGS} --format csv"
    shell.put_text("first.csv", "5,7,1\n")
    shell(command)
    shell.put_text("second.csv", "4,7,10\n")
    with pytest.raises(StreamingQueryException, match="position 4 comes after 5"):
        shell(command)
    shell(f"{command} --any-order")
    assert to_multiset(read_output(spark, shell["out"])) == to_multiset(
        [(5, 7, 1), (4, 7, 11)]
    )


def test_stream_trace(spark, shell):
    shell.put_rows(
        "event_lines",
        numbered((from_epoch_ms(0), 1, line) for line in ["9 c", "7 a", "5 b"]),
    )
    shell(f"stream-trace {STREAM_ARGS} --policy punctuated")
    trace_df = read_output(spark, shell["out"]).select("seq", "watermark_ms")
    assert to_multiset(trace_df) == to_multiset(enumerate([None, 7, 7]))


def test_stream_buffered_sink(spark, shell):
    shell.put_rows("sink_records", numbered([("a", 1), ("b", 2), ("c", 3), ("d", 4)]))
    shell(f"stream-buffered-sink {STREAM_ARGS} --lanes 1 --threshold 3")
    shell("export-state --kind buffers --checkpoint {checkpoint} --output {held}")
    assert read_output(spark, shell["out"]).count() == 3
    assert spark.read.parquet(shell["held"]).collect() == [(0, [("d", 4)])]


def test_stream_counter(spark, shell):
    for _ in range(2):
        shell(
            "stream-counter --output {out} --checkpoint {c} --printed {t} --lanes 2 --values 1"
        )
    assert read_sorted_lines(shell["t"]) == ["0", "0", "1", "1"]
    assert to_multiset(read_output(spark, shell["out"])) == to_multiset(
        [(0, 0, 1), (1, 0, 1), (0, 1, 2), (1, 1, 2)]
    )


@pytest.mark.parametrize(
    "setting", ["--delay-ms -1", "--window-ms 0", "--policy periodic --tick-ms 0"]
)
def test_rejects_invalid_window_settings(shell, setting):
    with pytest.raises(ValueError):
        shell(f"stream-windows {STREAM_ARGS} --quarantine {{bad}} {setting}")
