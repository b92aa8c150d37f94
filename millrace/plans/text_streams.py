"""Queries that replay ``line_feed`` through the streaming word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import Tokenizer, normalized_words, verbatim_words
from millrace.operators.watermarks import DELAY_MS, WINDOW_MS
from millrace.operators.words import count_words, split_lines
from millrace.plans.sql_parts import (
    FILE_LINES_CTE,
    NORMALIZED_TOKENS_EXPR,
    VERBATIM_TOKENS_EXPR,
    build_words_cte,
    floor_to_multiple,
    to_epoch_ms,
)
from millrace.plans.workspace import Workspace, replay_table
from millrace.sinks.batches import read_latest_output, read_output
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.tables import read_table
from millrace.streaming.batch_watermark import window_words_job
from millrace.streaming.frequent_words import frequent_words_job
from millrace.streaming.job import StreamJob
from millrace.streaming.latest_totals import word_totals_job
from millrace.streaming.running_totals import read_held_totals, word_count_job

_RUNNING_COUNTS = """
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS running_count
FROM words"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running count for each occurrence of a lowercased word."""
    return _compute_running_counts(spark, data_dir, normalized_words)


STREAM_WORD_COUNT_SQL = (
    f"WITH {build_words_cte(NORMALIZED_TOKENS_EXPR)} {_RUNNING_COUNTS}"
)


def stream_word_count_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running count for each occurrence of a word, without normalization."""
    return _compute_running_counts(spark, data_dir, verbatim_words)


STREAM_WORD_COUNT_VERBATIM_SQL = (
    f"WITH {build_words_cte(VERBATIM_TOKENS_EXPR)} {_RUNNING_COUNTS}"
)


def word_count_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals from ``text_files`` in batch, then start the streaming count from them."""
    backfill_dir = Workspace(spark, "archive-totals").output
    backfill_lines = split_lines(read_table(spark, data_dir, "text_files"), "body")
    count_words(backfill_lines).write.parquet(backfill_dir)
    return _compute_running_counts(spark, data_dir, normalized_words, backfill_dir)


WORD_COUNT_BACKFILL_THEN_STREAM_SQL = f"""
WITH {FILE_LINES_CTE}, {build_words_cte(NORMALIZED_TOKENS_EXPR)}, archive AS (
    SELECT word, count(*) AS total FROM (SELECT unnest({NORMALIZED_TOKENS_EXPR}) AS word FROM lines) GROUP BY 1
)
SELECT seq, pos, word, running_count + coalesce(total, 0) AS running_count
FROM ({_RUNNING_COUNTS}) LEFT JOIN archive USING (word)"""


def held_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read word totals from the stopped job's state store, ready to initialize another job."""
    return read_held_totals(
        spark, _run_word_count(spark, data_dir, normalized_words).checkpoint
    )


HELD_WORD_TOTALS_SQL = f"""
WITH {build_words_cte(NORMALIZED_TOKENS_EXPR)} SELECT word, count(*) AS total FROM words GROUP BY word"""


def stream_word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each word's latest total from the stream into a keyed table and return its rows."""
    workspace = Workspace(spark, "word-totals")
    table = KeyedTable(spark, workspace.output, ["word"])
    replay_table(
        read_table(spark, data_dir, "line_feed"),
        lambda lines: word_totals_job(lines, table, workspace.checkpoint),
    )
    return table.read()


STREAM_WORD_TOTALS_UPSERT_SQL = f"""
WITH {build_words_cte(NORMALIZED_TOKENS_EXPR)}
SELECT word, count(*) AS total, max(seq) AS last_seq FROM words GROUP BY word"""


def stream_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ten-second tumbling windows of arrival time, emitting each window once."""
    workspace = Workspace(spark, "windowed-words")

    def build_job(lines: DataFrame) -> StreamJob:
        return window_words_job(
            lines, WINDOW_MS, DELAY_MS, workspace.output, workspace.checkpoint
        )

    replay_table(
        read_table(spark, data_dir, "line_feed"),
        build_job,
        order=F.unix_micros("received_at"),
    )
    total = F.col("event_count").alias("total")
    return read_output(spark, workspace.output).select("window_start_ms", "word", total)


STREAM_WINDOWED_WORD_COUNT_SQL = f"""
WITH {build_words_cte(NORMALIZED_TOKENS_EXPR)}
SELECT {floor_to_multiple(to_epoch_ms("received_at"), 10000)} AS window_start_ms, word, count(*) AS total
FROM words
WHERE window_start_ms + 13000 <= (SELECT max({to_epoch_ms("received_at")}) FROM line_feed)
GROUP BY ALL"""


def stream_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (frequency of at least 1 in 500) without storing every word's count."""
    workspace = Workspace(spark, "frequent-words")
    replay_table(
        read_table(spark, data_dir, "line_feed"),
        lambda lines: frequent_words_job(lines, workspace.output, workspace.checkpoint),
    )
    return read_latest_output(spark, workspace.output)


def _compute_running_counts(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer, opening: str | None = None
) -> DataFrame:
    workspace = _run_word_count(spark, data_dir, tokenizer, opening)
    return read_output(spark, f"{workspace.output}/table")


def _run_word_count(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer, opening: str | None = None
) -> Workspace:
    workspace = Workspace(spark, "running-words")
    replay_table(
        read_table(spark, data_dir, "line_feed"),
        lambda lines: word_count_job(
            lines, workspace.output, workspace.checkpoint, tokenizer, opening
        ),
    )
    return workspace
