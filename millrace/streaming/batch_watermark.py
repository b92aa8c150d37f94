"""Windowed counts with a watermark that advances only between micro-batches.

Counts are exact when input arrives in event-time order. Otherwise, all on-time events are counted,
as are late events whose window was not closed by an earlier micro-batch. In exchange, the input is
read once and needs no ``seq``. The watermark is stored as a 64-bit integer because Spark's built-in
watermark supports neither pre-epoch nor nanosecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions.event_time import (
    delayed_watermark,
    last_closed_window,
    window_number,
)
from millrace.functions.text import Tokenizer, normalized_words, tokenizer_name
from millrace.operators.aggregate import drop_null_rows
from millrace.operators.windows import WINDOW_COL, with_window_bounds
from millrace.streaming.event_windows import (
    WATERMARK_STATE,
    OPEN_WINDOWS_STATE,
    WatermarkState,
)
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch


def window_counts_job(
    events: DataFrame,
    key: str,
    size_ms: int,
    delay_ms: int,
    output: str,
    checkpoint: str,
    time_col: str = "ts_ms",
    **settings: str,
) -> BatchwiseJob:
    """Build a job that appends the counts of each closed window to ``output``.

    Each row contains the window bounds, ``key`` and ``event_count``. Events with a null timestamp
    are dropped. Events with a null key advance the watermark but are excluded from the output.
    """
    require_at_least(1, size_ms=size_ms)
    require_at_least(0, delay_ms=delay_ms)
    window = F.col(WINDOW_COL)
    stream = drop_null_rows(events, time_col).select(
        window_number(F.col(time_col), size_ms).alias(WINDOW_COL),
        key,
        F.lit(1).cast("long").alias("event_count"),
        F.col(time_col).alias("_newest"),
    )

    def process_batch(batch: MicroBatch) -> None:
        previous_watermark = WatermarkState(**batch.carried_value(WATERMARK_STATE, {}))
        windows = batch.cache(
            batch.rows.filter(~previous_watermark.has_closed(window))
            .unionByName(batch.carried(OPEN_WINDOWS_STATE, stream.schema))
            .groupBy(WINDOW_COL, key)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("_newest").alias("_newest"),
            )
        )
        candidate_window = last_closed_window(
            delayed_watermark(F.max("_newest"), delay_ms), size_ms
        )
        closed_through = windows.agg(
            F.greatest(candidate_window, F.lit(previous_watermark.closed_through))
        ).first()[0]
        watermark = WatermarkState(closed_through, closed_through)
        counts = drop_null_rows(windows.drop("_newest"), key)
        batch.carry_value(WATERMARK_STATE, watermark._asdict())
        batch.meanwhile(
            batch.carry,
            OPEN_WINDOWS_STATE,
            counts.filter(~watermark.has_closed(window)),
        )
        if batch.is_first or watermark != previous_watermark:
            batch.emit(
                with_window_bounds(
                    counts.filter(watermark.has_closed(window)), size_ms
                ),
                output,
            )

    settings |= {"size_ms": size_ms, "delay_ms": delay_ms, "key": key, "time": time_col}
    return BatchwiseJob(
        stream, checkpoint, process_batch, outputs=[output], settings=settings
    )


def window_words_job(
    lines: DataFrame,
    size_ms: int,
    delay_ms: int,
    output: str,
    checkpoint: str,
    tokenizer: Tokenizer = normalized_words,
) -> BatchwiseJob:
    """Build a job that counts each ``word`` per ``received_at`` window.

    Lines with no words still advance the watermark.
    """
    words = lines.select(
        F.unix_millis("received_at").alias("ts_ms"),
        F.explode_outer(tokenizer(F.col("line"))).alias("word"),
    )
    return window_counts_job(
        words,
        "word",
        size_ms,
        delay_ms,
        output,
        checkpoint,
        tokenizer=tokenizer_name(tokenizer),
    )
