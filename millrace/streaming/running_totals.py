"""Running sums and word counts that emit the key's updated total for every input record.

Spark's streaming aggregation maintains the totals, since it pre-aggregates hot keys and updates
only changed keys. It yields one row per key per micro-batch, so the input records are unioned with
its output, and each record's total is derived by subtracting later records from the key's
end-of-batch total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.functions.integers import narrow, widen
from millrace.functions.nulls import require_non_null
from millrace.functions.text import Tokenizer, normalized_words, tokenizer_name
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.scan import with_running_aggregates
from millrace.operators.words import tokenize
from millrace.sources.files import read_record_stream
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch


def running_sum_job(
    pairs: DataFrame,
    output: str,
    checkpoint: str,
    key: str = "key_id",
    value: str = "amount",
    order: str = "seq",
    keep: Sequence[str] = (),
) -> BatchwiseJob:
    """Append the order, key, ``keep`` columns and exact ``running_total`` of each non-null pair."""

    def process_batch(batch: MicroBatch) -> None:
        total = narrow(F.col("total")).alias("running_total")
        batch.emit(
            _derive_running_totals(batch, key, [order]).select(
                order, key, *keep, total
            ),
            output,
        )

    weight = widen(F.col(value)).alias("weight")
    records = drop_null_rows(pairs, key, value).select(order, key, *keep, weight)
    stream = _with_closing_totals(records, key, order)
    return _build_job(
        stream, order, process_batch, output, checkpoint, key=key, value=value
    )


def word_count_job(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    tokenizer: Tokenizer = normalized_words,
    opening_totals: str | None = None,
) -> BatchwiseJob:
    """Emit a ``running_count`` for each word occurrence in a stream of (``seq``, ``line``).

    Results are written to ``<output>/table`` as rows and to ``<output>/lines`` as ``(word,count)``
    lines. In the text output, records whose word contains a line feed are quarantined instead.
    ``opening_totals`` is a Parquet table of initial (``word``, ``total``) counts. It is a second
    source of the same query, so the checkpoint guarantees it is read only once.
    """

    def process_batch(batch: MicroBatch) -> None:
        totals = _derive_running_totals(batch, "word", ["seq", "pos"])
        counts = totals.select(
            "seq", "pos", "word", F.col("total").alias("running_count")
        )
        stored_counts = batch.emit(counts, f"{output}/table")
        batch.emit_lines(
            stored_counts.select("word", "running_count"), f"{output}/lines"
        )

    initial_totals = None
    if opening_totals is not None:
        initial_totals = read_record_stream(
            lines.sparkSession, opening_totals, "word string, total bigint"
        )
    stream = _with_closing_totals(
        tokenize(lines, tokenizer), "word", "seq", initial_totals
    )
    return _build_job(
        stream,
        "seq",
        process_batch,
        output,
        checkpoint,
        tokenizer=tokenizer_name(tokenizer),
    )


def read_held_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each key's ``total`` from the state store of a stopped job built by this module."""
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    key_col, total_col = state.columns[:2]
    return state.select(key_col, narrow(F.col(total_col)).alias("total"))


def _build_job(
    stream: DataFrame,
    order: str,
    process_batch: Callable[[MicroBatch], None],
    output: str,
    checkpoint: str,
    **settings: Any,
) -> BatchwiseJob:
    return BatchwiseJob(
        stream,
        checkpoint,
        process_batch,
        outputs=[output],
        settings=settings,
        output_mode="update",
        order=F.col(order),
        cached=True,
    )


def _with_closing_totals(
    records: DataFrame, key: str, order: str, initial_totals: DataFrame | None = None
) -> DataFrame:
    """Union the records, with ``weight`` negated, with one end-of-batch total per changed key."""
    increments = records.select(key, F.col("weight").alias("total"))
    if initial_totals is not None:
        increments = increments.unionByName(initial_totals)
    closing_totals = increments.groupBy(key).agg(F.sum("total").alias("weight"))
    negated = records.withColumns(
        {order: require_non_null(order), "weight": -F.col("weight")}
    )
    return negated.unionByName(closing_totals, allowMissingColumns=True)


def _derive_running_totals(
    batch: MicroBatch, key: str, order: Sequence[str]
) -> DataFrame:
    """Add each record's running ``total``. Closing totals have null order values and sort first."""
    totals = with_running_aggregates(
        batch.rows,
        {"total": folds.total(F.col("weight"))},
        order=order,
        keys=[key],
        descending=True,
        exclusive=True,
        row_count=batch.tallies["rows"],
    )
    return totals.filter(F.col(order[0]).isNotNull())
