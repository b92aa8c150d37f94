"""Streaming job lifecycle: start, drain and finish."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.storage import HadoopFileSystem
from millrace.streaming.checkpoint import BACKFILL_BATCH_ID, Checkpoint
from millrace.streaming.micro_batch import MicroBatch, create_empty_df

# Default trigger interval: how often a running job reads new input and checkpoints its progress.
INTERVAL_MS = 200

_STEP_CONF = {
    # Without this, a small cached result is written as many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    # Data is cached for only one batch, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    # Even a small broadcast may have to wait for a full scan of the batch.
    "spark.sql.broadcastTimeout": -1,
}


class StreamJob:
    """A streaming query bound to a checkpoint that is retained when the job stops."""

    def __init__(self, writer: DataStreamWriter, checkpoint: str) -> None:
        self._writer = writer.option("checkpointLocation", checkpoint)

    def start(self, interval_ms: int = INTERVAL_MS) -> StreamingQuery:
        """Start or resume the job and process input until the returned query is stopped."""
        return self._launch(processingTime=f"{interval_ms} milliseconds")

    def drain(self) -> None:
        """Start or resume the job, process all available input, and stop with state preserved."""
        self._launch(availableNow=True).awaitTermination()

    def catch_up(self) -> None:
        """Run the job with a processing-time trigger and stop it once no input remains."""
        query = self.start(interval_ms=0)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def finish(self) -> None:
        """Drain the job one last time, once its input is complete."""
        self.drain()

    def _launch(self, **trigger: Any) -> StreamingQuery:
        return self._writer.trigger(**trigger).start()


class JobChain:
    """A pipeline of jobs, each reading the previous job's output, run like one ``StreamJob``."""

    def __init__(self, *jobs: StreamJob) -> None:
        self._jobs = jobs

    def start(self, interval_ms: int = INTERVAL_MS) -> list[StreamingQuery]:
        return [job.start(interval_ms) for job in self._jobs]

    def drain(self) -> None:
        for job in self._jobs:
            job.drain()

    def catch_up(self) -> None:
        for job in self._jobs:
            job.catch_up()

    def finish(self) -> None:
        for job in self._jobs:
            job.finish()


def append_job(stream: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append every row of ``stream`` to the Parquet table ``output`` exactly once."""
    return StreamJob(
        stream.writeStream.format("parquet").option("path", output), checkpoint
    )


class BatchwiseJob(StreamJob):
    """A job that calls ``process_batch`` on each micro-batch of ``stream``.

    ``outputs`` lists the output directories, which must be empty when the checkpoint is new.
    ``settings`` holds the configuration that the checkpointed state depends on; resuming with
    different settings fails. With ``closing_step``, ``finish`` processes a final empty batch with
    ``is_last`` set, after which the job cannot be restarted.

    If ``order`` is set, the job fails before processing a batch that is out of order relative to
    earlier batches. The same check counts the batch's ``rows`` and the rows matching each predicate
    in ``tallies``. Set ``cached`` if the rows are expensive to recompute. Set ``feeds_itself`` if
    the job reads a directory it also writes to, so that ``drain`` uses ``catch_up``.
    """

    def __init__(
        self,
        stream: DataFrame,
        checkpoint: str,
        process_batch: Callable[[MicroBatch], None],
        *,
        outputs: Sequence[str],
        settings: Mapping[str, Any] | None = None,
        output_mode: str = "append",
        closing_step: bool = False,
        order: Column | None = None,
        tallies: Mapping[str, Column] | None = None,
        cached: bool = False,
        feeds_itself: bool = False,
    ) -> None:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(self._on_batch)
        super().__init__(writer, checkpoint)
        self._spark = stream.sparkSession
        self._schema = stream.schema
        self._checkpoint = Checkpoint(self._spark, checkpoint)
        self._step = process_batch
        self._outputs = outputs
        self._settings = dict(settings or {})
        self._closing_step = closing_step
        self._order = order
        self._tallies = {"rows": F.lit(True), **(tallies or {})}
        self._cached = cached
        self._feeds_itself = feeds_itself
        self._accepts_any_order = False
        self._query: StreamingQuery | None = None

    def accept_any_order(self) -> None:
        """Allow out-of-order records across batches, processing them in batch order."""
        self._accepts_any_order = True

    def backfill(self, historical_df: DataFrame) -> None:
        """Bootstrap a new job with a static DataFrame as its first batch. Repeat calls are no-ops.

        The DataFrame must match the stream's schema. Only suitable for jobs that do not use Spark's
        state store, which a static DataFrame would bypass.
        """
        if self._checkpoint.is_backfilled:
            return
        if not self._checkpoint.is_new:
            raise RuntimeError(
                f"the job at {self._checkpoint.folder} has already started"
            )
        self._checkpoint.hold_to(self._settings)
        self._run_step(historical_df, BACKFILL_BATCH_ID)
        self._checkpoint.mark_backfilled()

    def drain(self) -> None:
        if self._feeds_itself:
            self.catch_up()
        else:
            super().drain()

    def finish(self) -> None:
        if not self._checkpoint.is_finished:
            self.drain()
        if self._closing_step:
            # Mark as finished first, so a failed final batch allows a retry but not a restart.
            batch_id = self._checkpoint.mark_finished()
            self._run_step(
                create_empty_df(self._spark, self._schema), batch_id, is_last=True
            )

    def _launch(self, **trigger: Any) -> StreamingQuery:
        if self._checkpoint.is_finished:
            raise RuntimeError(
                f"the job at {self._checkpoint.folder} has been finished"
            )
        if self._checkpoint.is_new:
            for path in self._outputs:
                if HadoopFileSystem(self._spark, path).names(path):
                    raise FileExistsError(
                        f"{path} is not empty, but the checkpoint is new"
                    )
        if self._settings:
            self._checkpoint.hold_to(self._settings)
        # A batch may start before the launch returns, and must not see the previous query.
        self._query = None
        self._query = super()._launch(**trigger)
        return self._query

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query runs in a cloned session, so this does not affect the caller's configuration.
        for key, value in _STEP_CONF.items():
            batch_df.sparkSession.conf.set(key, value)
        try:
            self._run_step(batch_df, batch_id)
        except Py4JJavaError as error:
            if self._query is None or self._query.isActive:
                raise
            raise _build_cancellation_error(self._spark, error) from None

    def _run_step(
        self, batch_df: DataFrame, batch_id: int, is_last: bool = False
    ) -> None:
        checkpoint = self._checkpoint
        checkpoint.files.make_folder(checkpoint.carried_folder(batch_id))
        with MicroBatch(batch_df, batch_id, checkpoint, is_last) as batch:
            if self._cached:
                batch.cache(batch_df)
            if self._order is not None and not is_last:
                self._check_and_tally(batch)
            self._step(batch)
        # Retain the previous batch's state, since this batch is retried unless it commits.
        checkpoint.files.remove_own_folder(checkpoint.carried_folder(batch_id - 2))

    def _check_and_tally(self, batch: MicroBatch) -> None:
        prev_max = (
            batch.carried_value("reached")
            if batch.has_carried_value("reached")
            else None
        )
        batch_min, batch_max, *counts = batch.rows.agg(
            F.min(self._order),
            F.max(self._order),
            *map(F.count_if, self._tallies.values()),
        ).first()
        if (
            None not in (batch_min, prev_max)
            and batch_min < prev_max
            and not self._accepts_any_order
        ):
            raise ValueError(
                f"input out of order: position {batch_min} comes after {prev_max}"
            )
        batch.carry_value("reached", prev_max if batch_max is None else batch_max)
        batch.tallies.update(dict(zip(self._tallies, counts)))


def _build_cancellation_error(
    spark: SparkSession, error: Py4JJavaError
) -> Py4JJavaError:
    """Convert a cancelled batch's error into one that Spark treats as a clean stop.

    Spark searches the message for the cause, and a full Java trace makes it overflow its stack.
    """
    cause = spark._jvm.InterruptedException("the job was cancelled")
    cause.setStackTrace(cause.getStackTrace()[:1])
    return Py4JJavaError(error.errmsg, cause)
