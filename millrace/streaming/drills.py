"""Fault injection helpers that interrupt a job to verify exactly-once recovery on real storage."""

from __future__ import annotations

import random
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import INTERVAL_MS, StreamJob


def cancel_mid_run(job: StreamJob, after_batches: int) -> None:
    """Run an unbounded job for ``after_batches`` batches, then cancel it after a random delay."""
    interval_seconds = INTERVAL_MS / 1000
    query = job.start()
    try:
        while len(query.recentProgress) < after_batches:
            if query.awaitTermination(interval_seconds):
                return
        time.sleep(random.uniform(0, interval_seconds))
    finally:
        query.stop()


def crash_after_upsert(
    spark: SparkSession,
    table: KeyedTable,
    job_factory: Callable[[KeyedTable], StreamJob],
) -> None:
    """Fail a job after it upserts its next batch into ``table``, before the checkpoint commit."""
    crashing_table = _CrashingTable(spark, table.folder, table.keys)
    try:
        job_factory(crashing_table).drain()
    except StreamingQueryException:
        if not crashing_table.has_crashed:
            raise
    else:
        raise RuntimeError("the drill found no batch to crash in")


class _CrashingTable(KeyedTable):
    has_crashed = False

    def upsert(self, changes: DataFrame, version: int) -> None:
        super().upsert(changes, version)
        self.has_crashed = True
        raise RuntimeError("planned crash of a recovery drill")
