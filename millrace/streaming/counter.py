"""Parallel streaming counter. Each lane emits 0, 1, 2, ... and resumes from its saved offset."""

from __future__ import annotations

import logging
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.sources.counter import explode_ranges
from millrace.streaming.checkpoint import Checkpoint
from millrace.streaming.job import INTERVAL_MS, BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

log = logging.getLogger(__name__)

_OFFSETS_STATE = "lane_offsets"
_HEARTBEAT = "beat"
_POLL_SECONDS = 0.05


def build_uniform_rates(spark: SparkSession, lanes: int, pace: int) -> DataFrame:
    """Build a rate table for lanes 0 to ``lanes - 1``, all with the same ``pace``."""
    require_at_least(1, lanes=lanes, pace=pace)
    lane = F.col("id").cast("int").alias("lane")
    return spark.range(lanes).select(lane, F.lit(pace).alias("pace"))


class CounterRun(BatchwiseJob):
    """A single counter run that appends rows of ``lane``, ``counter_value`` and ``run_no``.

    Each ``lane`` in ``rates`` emits ``pace`` values per micro-batch or, if ``free_running`` is set,
    per 200 ms elapsed since its previous batch. A lane stops after emitting ``values_per_lane``
    values in this run, or at its ``length`` (exclusive) if ``rates`` has that column. If
    ``printed`` is given, the values are also written to that directory as plain text.

    Lanes and rates may change between runs: new lanes start at 0, and omitted lanes retain their
    offsets.
    """

    def __init__(
        self,
        rates: DataFrame,
        output: str,
        checkpoint: str,
        values_per_lane: int | None = None,
        printed: str | None = None,
        free_running: bool = False,
    ) -> None:
        if values_per_lane is not None:
            require_at_least(0, values_per_lane=values_per_lane)
        spark = rates.sparkSession
        heartbeats = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        outputs = [output] if printed is None else [output, printed]
        super().__init__(heartbeats, checkpoint, self._count_on, outputs=outputs)
        if "length" not in rates.columns:
            rates = rates.withColumn("length", F.lit(None).cast("long"))
        self._paces = rates.select("lane", F.col("pace").cast("long"), "length")
        self._offsets_schema = (
            f"lane {rates.schema['lane'].dataType.simpleString()}, "
            "next_value bigint, pace bigint, run_end bigint, run_no int"
        )
        self._output = output
        self._printed = printed
        self._values_per_lane = values_per_lane
        self._free_running = free_running
        self._run_no = _report_restored_offsets(spark, checkpoint) + 1
        self._run_id = uuid.uuid4().hex
        self._last_beat: float | None = None
        self._strides_left = math.inf
        self._final_batch: int | None = None

    def run(self, interval_ms: int = INTERVAL_MS) -> None:
        """Run until every lane reaches its limit (forever if unbounded), then stop the query."""
        query = self.start(interval_ms)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                progress = self._final_batch is not None and query.lastProgress
                if progress and progress.batchId >= self._final_batch:
                    return
        finally:
            query.stop()

    def _count_on(self, batch: MicroBatch) -> None:
        """Advance the lane offsets and emit this batch's values.

        The heartbeat is saved first, so a batch replayed by a later run produces the same output.
        """
        now = time.monotonic()
        is_run_start = self._last_beat is None
        stride = 1
        if self._free_running and not is_run_start:
            stride = (now - self._last_beat) * 1000 / INTERVAL_MS
        heartbeat = batch.carry_value(
            _HEARTBEAT, {"run": self._run_id, "opens": is_run_start, "stride": stride}
        )

        offsets = batch.carried(_OFFSETS_STATE, self._offsets_schema)
        if heartbeat["opens"]:
            ranges = batch.carry(
                _OFFSETS_STATE, _advance_offsets(self._with_paces(offsets), 1)
            )
        else:
            ranges = _advance_offsets(offsets, heartbeat["stride"])
            batch.meanwhile(batch.carry, _OFFSETS_STATE, ranges)
        values = explode_ranges(ranges).select("lane", "counter_value", "run_no")
        batch.meanwhile(batch.emit, values, self._output)
        if self._printed is not None:
            batch.meanwhile(
                batch.emit_lines, values.select("counter_value"), self._printed
            )

        if heartbeat["run"] == self._run_id and self._final_batch is None:
            self._last_beat = now
            self._strides_left = (
                _strides_left(ranges) if is_run_start else self._strides_left - stride
            )
            if self._strides_left <= 0:
                self._final_batch = batch.number

    def _with_paces(self, offsets: DataFrame) -> DataFrame:
        start_offset = F.zeroifnull("next_value")
        run_end = F.least(
            start_offset + F.lit(self._values_per_lane).cast("long"), "length"
        )
        return (
            offsets.select("lane", "next_value")
            .join(self._paces, "lane", "full")
            .select(
                "lane",
                start_offset.alias("next_value"),
                F.zeroifnull("pace").alias("pace"),
                run_end.alias("run_end"),
                F.lit(self._run_no).alias("run_no"),
            )
        )


def read_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``next_value`` to emit for each ``lane`` of a stopped counter."""
    return (
        Checkpoint(spark, checkpoint)
        .read_carried(_OFFSETS_STATE)
        .select("lane", "next_value")
    )


def _advance_offsets(offsets: DataFrame, stride: float) -> DataFrame:
    start_offset = F.col("next_value")
    end_offset = F.greatest(
        start_offset, F.least(start_offset + F.ceil(F.col("pace") * stride), "run_end")
    )
    return offsets.withColumns({"first_value": start_offset, "next_value": end_offset})


def _strides_left(offsets: DataFrame) -> float:
    remaining = F.coalesce(
        (F.col("run_end") - F.col("next_value")) / F.col("pace"), F.lit(math.inf)
    )
    return offsets.filter(F.col("pace") > 0).agg(F.max(remaining)).first()[0] or 0


def _report_restored_offsets(spark: SparkSession, checkpoint: str) -> int:
    """Log the restored offsets and return the previous run number, or 0 if there is none."""
    try:
        offsets = Checkpoint(spark, checkpoint).read_carried(_OFFSETS_STATE)
    except FileNotFoundError:
        log.info("no saved offsets: all lanes start at 0")
        return 0
    lane_count, min_offset, max_offset, last_run_no = offsets.agg(
        F.count("*"), F.min("next_value"), F.max("next_value"), F.max("run_no")
    ).first()
    log.info(
        "restored the offsets of %s lanes: from %s to %s",
        lane_count,
        min_offset,
        max_offset,
    )
    return last_run_no or 0
