"""Streaming ingestion of plain text lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.operators.partitioning import Lookup
from millrace.operators.scan import with_running_aggregates
from millrace.sources.files import FILE_ORDER_COLS, read_line_stream, read_output_stream
from millrace.sources.tables import SCHEMAS
from millrace.streaming.job import BatchwiseJob, JobChain, StreamJob, append_job
from millrace.streaming.micro_batch import MicroBatch


def landing_job(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    batch_bytes: int | None = None,
) -> StreamJob:
    """Append each ``line`` of the files in ``input_dir`` to the table ``output`` exactly once."""
    return append_job(
        read_line_stream(spark, input_dir, batch_bytes).select("line"),
        output,
        checkpoint,
    )


def text_file_job(
    spark: SparkSession,
    input_dir: str,
    checkpoint: str,
    job_factory: Callable[[DataFrame], StreamJob],
    batch_bytes: int | None = None,
) -> JobChain:
    """Number the raw lines in ``input_dir`` as they arrive and run an ordered job on them."""
    numbered_path = f"{checkpoint}/numbering/lines"
    lines = read_line_stream(spark, input_dir, batch_bytes)
    upstream_job = numbering_job(
        lines, numbered_path, f"{checkpoint}/numbering/checkpoint"
    )
    return JobChain(
        upstream_job,
        job_factory(read_output_stream(spark, numbered_path, SCHEMAS["line_feed"])),
    )


def numbering_job(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    origin: Sequence[str] = FILE_ORDER_COLS,
) -> BatchwiseJob:
    """Add ``seq`` (required by ordered jobs) and the ingestion time ``received_at`` to each line.

    Lines are numbered from 0, ordered by batch, then ``origin`` columns, then source order. The
    default suits ``read_line_stream``; a single-partition source, such as a socket, needs no origin
    columns. Only the line counts per origin and task are shuffled, never the lines themselves.
    """
    chunk_keys = [*origin, "task"]

    def process_batch(batch: MicroBatch) -> None:
        # A batch's partitions are fixed, so task and row IDs are stable across recomputation.
        indexed = batch.rows.withColumns(
            {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
        chunks = batch.cache(
            indexed.groupBy(*chunk_keys).agg(
                F.count("*").alias("size"), F.max("row").alias("last_row")
            )
        )
        chunk_count, line_count = chunks.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        end_offsets = with_running_aggregates(
            chunks,
            {"end": folds.total(F.col("size"))},
            order=chunk_keys,
            row_count=chunk_count,
        )
        first_seq = batch.carried_value("next_seq", 0)
        seq = first_seq + F.col("end") - 1 - (F.col("last_row") - F.col("row"))
        joined = Lookup(end_offsets, chunk_keys, chunk_count).join_to(
            indexed, spread_by="row"
        )
        received_at = F.current_timestamp().alias("received_at")
        batch.emit(joined.select(seq.alias("seq"), received_at, "line"), output)
        batch.carry_value("next_seq", first_seq + line_count)

    return BatchwiseJob(lines, checkpoint, process_batch, outputs=[output])
