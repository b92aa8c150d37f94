"""Approximate frequent words (heavy hitters) over an unbounded stream, using fixed-size state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.operators.words import explode_words
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

DEFAULT_ONE_IN = 500

# The sketch overcounts by at most 3.5 N / slots, and Spark allocates 4/3 slots per tracked word.
_TRACKED_PER_SHARE = 8


def frequent_words_job(
    lines: DataFrame, output: str, checkpoint: str, one_in: int = DEFAULT_ONE_IN
) -> BatchwiseJob:
    """After each micro-batch, report words making up at least 1 / ``one_in`` of all N words seen.

    The state is a single frequent-items sketch, merged from per-task sketches. ``estimate`` never
    undercounts, and overcounts by less than N / (2 * ``one_in``). Every frequent word is therefore
    reported, and no word below half the threshold is. ``all_words`` is exactly N.
    """
    require_at_least(1, one_in=one_in)
    candidates = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(2 * one_in),
        F.lit(_TRACKED_PER_SHARE * one_in),
    )
    report = (
        explode_words(lines)
        .agg(candidates.alias("candidates"), F.count("*").alias("all_words"))
        .select(F.inline("candidates").alias("word", "estimate"), "all_words")
        .filter(F.col("estimate") * one_in >= F.col("all_words"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(batch.rows, output, keep_empty=True)

    settings = {"one_in": one_in}
    return BatchwiseJob(
        report,
        checkpoint,
        process_batch,
        outputs=[output],
        settings=settings,
        output_mode="complete",
    )
