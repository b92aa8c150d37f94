"""Streaming jobs that upsert the latest total for each key into a table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.integers import exact_sum
from millrace.functions.text import Tokenizer, normalized_words, tokenizer_name
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.words import explode_words
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

# Number of old table versions to retain for readers that are still using them.
_RETAINED_VERSIONS = 100


def word_totals_job(
    lines: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    tokenizer: Tokenizer = normalized_words,
) -> BatchwiseJob:
    """Maintain ``total`` and ``last_seq`` per ``word`` in ``table``."""
    totals = (
        explode_words(lines, tokenizer, keep=["seq"])
        .groupBy("word")
        .agg(F.count("*").alias("total"), F.max("seq").alias("last_seq"))
    )
    return upsert_job(totals, table, checkpoint, tokenizer=tokenizer_name(tokenizer))


def record_totals_job(
    records: DataFrame, table: KeyedTable, checkpoint: str
) -> BatchwiseJob:
    """Maintain ``record_count``, ``total`` and ``last_seq`` per ``record_key`` in ``table``."""
    totals = (
        drop_null_rows(records, "record_key", "amount")
        .groupBy("record_key")
        .agg(
            F.count("*").alias("record_count"),
            exact_sum(F.col("amount")).alias("total"),
            F.max("seq").alias("last_seq"),
        )
    )
    return upsert_job(totals, table, checkpoint)


def upsert_job(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint: str, **settings: Any
) -> BatchwiseJob:
    """Upsert the changed rows of a streaming aggregation, writing one version per micro-batch.

    Retries are idempotent: rows hold totals rather than deltas, and each version is applied once.
    """

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, version=batch.number)
        table.prune(oldest=batch.number - _RETAINED_VERSIONS)

    return BatchwiseJob(
        aggregated_df,
        checkpoint,
        process_batch,
        outputs=[table.folder],
        settings=settings,
        output_mode="update",
    )
