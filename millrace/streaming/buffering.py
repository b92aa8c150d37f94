"""Buffered sink for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.operators.buffering import (
    LANES,
    THRESHOLD,
    Queues,
    assign_lanes,
    enqueue,
    flush_full_groups,
    restore_queues,
)
from millrace.streaming.checkpoint import Checkpoint
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

_BUFFERED_RECORDS_STATE = "held_records"
_LANE_LENGTHS_STATE = "lane_lengths"


def buffered_sink_job(
    records: DataFrame,
    output: str,
    checkpoint: str,
    lanes: int = LANES,
    threshold: int = THRESHOLD,
    saved: DataFrame | None = None,
) -> BatchwiseJob:
    """Build a job that buffers records per lane and flushes full groups to ``output``.

    Output rows include ``lane``, ``place`` and ``flush_no``. A record's lane (logical partition) is
    its ``seq`` modulo ``lanes``. A new job is initialized from the ``saved`` buffers (``old_lane``,
    ``held``), which may come from a job with a different lane count or threshold.
    """
    require_at_least(1, lanes=lanes, threshold=threshold)

    def process_batch(batch: MicroBatch) -> None:
        records_with_lane = assign_lanes(batch.rows, "seq", lanes)
        batch.emit(
            buffer_batch(batch, records_with_lane, lanes, threshold, saved), output
        )

    settings = {"lanes": lanes, "threshold": threshold}
    return BatchwiseJob(
        records,
        checkpoint,
        process_batch,
        outputs=[output],
        settings=settings,
        order=F.col("seq"),
    )


def buffer_batch(
    batch: MicroBatch,
    records: DataFrame,
    lanes: int,
    threshold: int,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Return the records this batch flushes, saving the rest and each lane's length as state."""
    if batch.is_first and saved is not None:
        previous_queues = restore_queues(saved, lanes)
    else:
        buffer_schema = records.withColumn("place", F.lit(None).cast("long")).schema
        previous_queues = Queues(
            batch.carried(_BUFFERED_RECORDS_STATE, buffer_schema),
            batch.carried(_LANE_LENGTHS_STATE, "lane int, length bigint"),
        )
    updated_queues = enqueue(records, previous_queues, row_count=batch.tallies["rows"])
    lengths = batch.carry(_LANE_LENGTHS_STATE, updated_queues.lengths)
    queued_df = batch.cache(
        flush_full_groups(Queues(updated_queues.records, lengths), lanes, threshold)
    )
    buffered_df = queued_df.filter(~F.col("is_released")).drop(
        "is_released", "flush_no"
    )
    batch.meanwhile(batch.carry, _BUFFERED_RECORDS_STATE, buffered_df)
    return queued_df.filter("is_released").select(*records.columns, "place", "flush_no")


def carry_forward_buffers(batch: MicroBatch) -> None:
    """Copy the previous batch's buffer state to an empty batch, which has nothing to flush.

    The state stays small regardless of stream length, since each lane is below the flush threshold.
    """
    for state_name in (_BUFFERED_RECORDS_STATE, _LANE_LENGTHS_STATE):
        batch.meanwhile(batch.carry_unchanged, state_name)


def read_buffered_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a stopped sink's unflushed records, including their ``lane`` and ``place``."""
    return Checkpoint(spark, checkpoint).read_carried(_BUFFERED_RECORDS_STATE)


def read_saved_buffers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the unflushed records as ``saved`` buffers for a new job.

    Each collected array is shorter than the flush threshold.
    """
    buffered_df = read_buffered_records(spark, checkpoint)
    record = F.struct(*buffered_df.drop("seq", "lane", "place").columns).alias("record")
    sorted_records = F.sort_array(F.collect_list(F.struct("place", record)))["record"]
    old_lane = F.col("lane").cast("long").alias("old_lane")
    return buffered_df.groupBy(old_lane).agg(sorted_records.alias("held"))
