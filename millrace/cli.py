"""Command-line interface with one subcommand per job. Inputs and outputs are directories."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import TOKENIZERS
from millrace.jobs.buffered_export import export_full_groups
from millrace.jobs.event_archive import recount_windows, validate_lines
from millrace.jobs.word_count import WordCountStore, count_words_in_folder
from millrace.operators import watermarks
from millrace.operators.averages import GROUP_SIZE
from millrace.operators.buffering import LANES, THRESHOLD
from millrace.operators.events import select_valid_events, parse_event_lines
from millrace.plans.catalog import QUERIES
from millrace.session import build_session
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.text import write_records
from millrace.sources.files import read_line_stream, read_record_stream
from millrace.sources.tables import SCHEMAS
from millrace.streaming.averages import average_job
from millrace.streaming.buffering import buffered_sink_job, read_saved_buffers
from millrace.streaming.counter import CounterRun, build_uniform_rates, read_offsets
from millrace.streaming.event_windows import (
    IDLE_GRACE_MS,
    EventWindows,
    read_pending_windows,
)
from millrace.streaming.frequent_words import DEFAULT_ONE_IN, frequent_words_job
from millrace.streaming.job import INTERVAL_MS, BatchwiseJob, JobChain, StreamJob
from millrace.streaming.latest_totals import word_totals_job
from millrace.streaming.lines import landing_job, numbering_job, text_file_job
from millrace.streaming.running_totals import (
    read_held_totals,
    running_sum_job,
    word_count_job,
)
from millrace.streaming.stateful import read_state
from millrace.streaming.trace import trace_job
from millrace.streaming.window_jobs import line_windows_job

Command = Callable[[SparkSession, Namespace], None]

_STATE_READERS_BY_KIND = {
    "totals": read_held_totals,
    "windows": read_pending_windows,
    "averages": read_state,
    "buffers": read_saved_buffers,
    "offsets": read_offsets,
}


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a directory of text files and write (word,total) lines."""
    count_words_in_folder(spark, args.input, args.output, TOKENIZERS[args.tokenizer])


def merge_word_count(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of file versions into the stored word totals."""
    WordCountStore(spark, args.output).merge(
        _read_table(spark, args.input, "text_files")
    )


def print_records(spark: SparkSession, args: Namespace) -> None:
    """Write columns of a Parquet table as (a,b) lines."""
    write_records(
        spark.read.parquet(args.input).select(args.columns),
        args.output,
        args.quarantine,
    )


def parse_events(spark: SparkSession, args: Namespace) -> None:
    """Validate stored event lines and write the valid ones as typed events."""
    lines = _read_table(spark, args.input, "event_lines")
    validate_lines(lines, args.output, args.quarantine, args.strict)


def recount(spark: SparkSession, args: Namespace) -> None:
    """Count stored event lines per key and window, including late events."""
    lines = _read_table(spark, args.input, "event_lines")
    recount_windows(lines, args.output, args.quarantine, args.window_ms, args.strict)


def buffered_sink(spark: SparkSession, args: Namespace) -> None:
    """Assign stored records to lanes round-robin and write full and partial groups separately."""
    records = _read_table(spark, args.input, "sink_records")
    export_full_groups(records, args.output, args.lanes, args.threshold)


def stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest lines from incoming text files into a table exactly once."""
    job = landing_job(spark, args.input, args.output, args.checkpoint, args.batch_bytes)
    _run_job(spark, args, job)


def stream_numbered_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest lines from incoming text files with sequence numbers for downstream ordered jobs."""
    lines = read_line_stream(spark, args.input, args.batch_bytes)
    _run_job(spark, args, numbering_job(lines, args.output, args.checkpoint))


def stream_word_count(spark: SparkSession, args: Namespace) -> None:
    """Emit a word's running total for each occurrence."""
    job_args = (args.output, args.checkpoint, TOKENIZERS[args.tokenizer], args.saved)
    _run_on_lines(
        spark, args, "line_feed", lambda lines: word_count_job(lines, *job_args)
    )


def stream_word_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain a keyed table of each word's latest total."""
    table = KeyedTable(spark, args.output, ["word"])
    job_args = (table, args.checkpoint, TOKENIZERS[args.tokenizer])
    _run_on_lines(
        spark, args, "line_feed", lambda lines: word_totals_job(lines, *job_args)
    )


def stream_frequent_words(spark: SparkSession, args: Namespace) -> None:
    """Report frequent words after each micro-batch, using fixed-size state."""
    job_args = (args.output, args.checkpoint, args.one_in)
    _run_on_lines(
        spark, args, "line_feed", lambda lines: frequent_words_job(lines, *job_args)
    )


def stream_running_sum(spark: SparkSession, args: Namespace) -> None:
    """Emit the running sum per key for each reading."""
    readings = _read_stream(spark, args, "readings")
    _run_job(
        spark,
        args,
        _configure_ordering(
            running_sum_job(readings, args.output, args.checkpoint), args
        ),
    )


def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Count events per key in event-time windows closed by a watermark."""
    policy = watermarks.build_named_policy(
        args.policy, args.delay_ms, args.tick_ms, args.markers
    )
    # Plain text is timestamped on ingestion, so its ticks can follow the local wall clock.
    grace_ms = args.idle_grace_ms if args.format == "text" else None
    windows = EventWindows(
        args.window_ms, policy, flush=args.flush, idle_grace_ms=grace_ms
    )
    job_args = (
        windows,
        args.output,
        args.quarantine,
        args.checkpoint,
        args.strict,
        args.printed,
    )
    _run_on_lines(
        spark, args, "event_lines", lambda lines: line_windows_job(lines, *job_args)
    )


def stream_trace(spark: SparkSession, args: Namespace) -> None:
    """Emit each valid event with the watermark in effect when it arrived."""
    policy = watermarks.build_named_policy(
        args.policy, args.delay_ms, args.tick_ms, args.markers
    )

    def build_job(lines: DataFrame) -> BatchwiseJob:
        events = select_valid_events(parse_event_lines(lines))
        return trace_job(events, policy, args.output, args.checkpoint)

    _run_on_lines(spark, args, "event_lines", build_job)


def stream_average(spark: SparkSession, args: Namespace) -> None:
    """Emit the integer mean of each fixed-size group of readings per key."""
    readings = _read_stream(spark, args, "readings")
    initial_state = args.saved and _read_table(spark, args.saved, "saved_averages")
    job = average_job(
        readings, args.output, args.checkpoint, args.group_size, initial_state
    )
    _run_job(spark, args, _configure_ordering(job, args))


def stream_buffered_sink(spark: SparkSession, args: Namespace) -> None:
    """Buffer records per lane and emit only full groups."""
    records = _read_stream(spark, args, "sink_records")
    initial_state = args.saved and _read_table(spark, args.saved, "saved_buffers")
    job = buffered_sink_job(
        records, args.output, args.checkpoint, args.lanes, args.threshold, initial_state
    )
    _run_job(spark, args, _configure_ordering(job, args))


def stream_counter(spark: SparkSession, args: Namespace) -> None:
    """Run a counter per lane, resuming from its saved offset."""
    rates = build_uniform_rates(spark, args.lanes, args.pace)
    CounterRun(rates, args.output, args.checkpoint, args.values, args.printed).run(
        args.interval_ms
    )


def export_state(spark: SparkSession, args: Namespace) -> None:
    """Export a stopped job's state to a Parquet table; the job stays resumable."""
    _STATE_READERS_BY_KIND[args.kind](spark, args.checkpoint).write.parquet(args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of standard tables and write its result."""
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


_OPTIONS = {
    "--input": dict(required=True, help="folder to read"),
    "--output": dict(required=True, help="folder to write"),
    "--checkpoint": dict(required=True, help="folder for progress and state"),
    "--quarantine": dict(required=True, help="folder for input that cannot be used"),
    "--printed": dict(help="folder that also gets the results, as lines of text"),
    "--saved": dict(help="Parquet table of state that a new job starts from"),
    "--format": dict(
        default="parquet", help="format of the input files; lines may be plain text"
    ),
    "--batch-bytes": dict(
        type=int, help="input per micro-batch (default: all that is there)"
    ),
    "--any-order": dict(
        action="store_true", help="accept files that hold earlier records"
    ),
    "--mode": dict(
        choices=["drain", "follow", "finish"],
        default="drain",
        help="stop when the input is used up (default), keep following it, or declare it complete",
    ),
    "--interval-ms": dict(
        type=int, default=INTERVAL_MS, help="time between micro-batches"
    ),
    "--tokenizer": dict(
        choices=TOKENIZERS, default="normalized", help="how lines become words"
    ),
    "--one-in": dict(
        type=int, default=DEFAULT_ONE_IN, help="a frequent word is one in this many"
    ),
    "--columns": dict(nargs="+", required=True, help="columns to write, in order"),
    "--strict": dict(action="store_true", help="fail on a bad line"),
    "--policy": dict(
        choices=watermarks.POLICY_NAMES, default="bounded", help="watermark policy"
    ),
    "--window-ms": dict(type=int, default=watermarks.WINDOW_MS, help="window size"),
    "--delay-ms": dict(type=int, default=watermarks.DELAY_MS, help="allowed disorder"),
    "--tick-ms": dict(
        type=int, default=watermarks.TICK_MS, help="periodic publishing interval"
    ),
    "--idle-grace-ms": dict(
        type=int,
        default=IDLE_GRACE_MS,
        help="silence after which a tick of plain text is over",
    ),
    "--markers": dict(
        nargs="*", default=watermarks.MARKER_KEYS, help="keys that advance time"
    ),
    "--flush": dict(
        action="store_true", help="fire all windows when the input is complete"
    ),
    "--group-size": dict(type=int, default=GROUP_SIZE, help="readings per average"),
    "--lanes": dict(type=int, default=LANES, help="number of lanes"),
    "--threshold": dict(type=int, default=THRESHOLD, help="records per released group"),
    "--pace": dict(type=int, default=1_000, help="values per lane and micro-batch"),
    "--values": dict(
        type=int, help="values per lane in this run (default: until cancelled)"
    ),
    "--kind": dict(
        choices=_STATE_READERS_BY_KIND, required=True, help="what the job holds"
    ),
}

_STREAM_OPTIONS = "--input --output --checkpoint --batch-bytes --mode --interval-ms"
_SOURCE_OPTIONS = f"{_STREAM_OPTIONS} --format --any-order"
_WATERMARK_OPTIONS = "--policy --delay-ms --tick-ms --markers"

_COMMANDS: dict[Command, str] = {
    word_count: "--input --output --tokenizer",
    merge_word_count: "--input --output",
    print_records: "--input --output --quarantine --columns",
    parse_events: "--input --output --quarantine --strict",
    recount: "--input --output --quarantine --strict --window-ms",
    buffered_sink: "--input --output --lanes --threshold",
    stream_lines: _STREAM_OPTIONS,
    stream_numbered_lines: _STREAM_OPTIONS,
    stream_word_count: f"{_SOURCE_OPTIONS} --tokenizer --saved",
    stream_word_totals: f"{_STREAM_OPTIONS} --format --tokenizer",
    stream_frequent_words: f"{_STREAM_OPTIONS} --format --one-in",
    stream_running_sum: _SOURCE_OPTIONS,
    stream_windows: (
        f"{_SOURCE_OPTIONS} {_WATERMARK_OPTIONS} --window-ms --idle-grace-ms --flush --quarantine --strict --printed"
    ),
    stream_trace: f"{_SOURCE_OPTIONS} {_WATERMARK_OPTIONS}",
    stream_average: f"{_SOURCE_OPTIONS} --group-size --saved",
    stream_buffered_sink: f"{_SOURCE_OPTIONS} --lanes --threshold --saved",
    stream_counter: "--output --checkpoint --lanes --pace --values --interval-ms --printed",
    export_state: "--checkpoint --output --kind",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        _configure_subcommand(
            subparsers.add_parser(name, help=_get_help_text(handler)), handler, options
        )

    query_parser = subparsers.add_parser("query", help=_get_help_text(query))
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="query", metavar="name"
    )
    for name, plan in QUERIES.items():
        _configure_subcommand(
            query_subparsers.add_parser(name, help=_get_help_text(plan)),
            query,
            "--input --output",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    args.run(build_session(args.app_name), args)


def _configure_subcommand(
    parser: ArgumentParser, handler: Command, options: str
) -> None:
    parser.description = handler.__doc__
    parser.set_defaults(run=handler, app_name=parser.prog, any_order=False)
    for option in options.split():
        parser.add_argument(option, **_OPTIONS[option])


def _get_help_text(func: Callable) -> str:
    """Return the first line of a function's docstring, formatted as argparse help text."""
    return func.__doc__.splitlines()[0].replace("``", "").replace("%", "%%")


def _read_table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _read_stream(spark: SparkSession, args: Namespace, schema_name: str) -> DataFrame:
    return read_record_stream(
        spark, args.input, SCHEMAS[schema_name], args.format, args.batch_bytes
    )


def _run_on_lines(
    spark: SparkSession,
    args: Namespace,
    schema_name: str,
    make_job: Callable[[DataFrame], BatchwiseJob],
) -> None:
    """Run a job on lines with a ``seq`` column, assigning it first for plain-text input."""

    def build_job(lines: DataFrame) -> BatchwiseJob:
        return _configure_ordering(make_job(lines), args)

    if args.format == "text":
        _run_job(
            spark,
            args,
            text_file_job(
                spark, args.input, args.checkpoint, build_job, args.batch_bytes
            ),
        )
    else:
        _run_job(spark, args, build_job(_read_stream(spark, args, schema_name)))


def _configure_ordering(job: BatchwiseJob, args: Namespace) -> BatchwiseJob:
    if args.any_order:
        job.accept_any_order()
    return job


def _run_job(spark: SparkSession, args: Namespace, job: StreamJob | JobChain) -> None:
    if args.mode == "follow":
        job.start(args.interval_ms)
        spark.streams.awaitAnyTermination()
    elif args.mode == "finish":
        job.finish()
    else:
        job.drain()
