"""Per-micro-batch context for state access, caching and output.

Per-key state lives in Spark's state store. Cross-key state, such as a watermark and its open
windows or a sink's buffers, is persisted in the checkpoint directory between micro-batches so that
the batch operators can process it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sinks.batches import append_lines, append_rows, write_if_absent
from millrace.streaming.checkpoint import BACKFILL_BATCH_ID, Checkpoint


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame, using ``limit(0)`` so the optimizer knows it is empty."""
    return spark.createDataFrame([], schema).limit(0)


class MicroBatch:
    """The ``rows`` of one micro-batch, with access to prior state and methods to write results.

    All writes are atomic, keyed by batch ID and never overwritten, so a batch retried after a
    failure starts from the same state and produces no duplicates. ``tallies`` holds the row counts
    collected by an ordered job.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, checkpoint: Checkpoint, is_last: bool
    ) -> None:
        self.rows = rows
        self.number = batch_id
        self.is_first = batch_id == BACKFILL_BATCH_ID or (
            batch_id == 0 and not checkpoint.is_backfilled
        )
        self.is_last = is_last
        self.tallies: Counter[str] = Counter()
        self._spark = rows.sparkSession
        self._files = checkpoint.files
        self._before = checkpoint.carried_folder(batch_id - 1)
        self._after = checkpoint.carried_folder(batch_id)
        self._cached: list[DataFrame] = []
        self._threads = ThreadPoolExecutor()
        self._under_way: list[Future] = []

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._threads.shutdown()
        while self._cached:
            self._cached.pop().unpersist()
        if exc_type is None:
            for future in self._under_way:
                future.result()

    def meanwhile(self, write_fn: Callable[..., Any], *args: Any) -> None:
        """Run a write asynchronously. The batch waits for it on exit and must not read its data."""
        thread_target = inheritable_thread_target(self._spark)(write_fn)
        self._under_way.append(self._threads.submit(thread_target, *args))

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the end of this batch."""
        if not rows.is_cached:
            self._cached.append(rows.persist())
        return rows

    def emit(
        self, rows: DataFrame, output_dir: str, keep_empty: bool = False
    ) -> DataFrame:
        """Append ``rows`` to a Parquet directory and return the stored rows for cheap reuse.

        An empty result is written only for the first batch, to establish the schema, or with
        ``keep_empty``, which suits snapshots where each batch supersedes the previous one.
        """
        return append_rows(rows, output_dir, self.number, keep_empty or self.is_first)

    def emit_lines(self, records: DataFrame, output_dir: str) -> None:
        """Append ``records`` to a directory of text files; see ``append_lines``."""
        append_lines(records, output_dir, self.number, self.is_first)

    def carried(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a state table saved by the previous batch; empty for the first batch."""
        if self.is_first:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(f"{self._before}/{name}")

    def carry(self, name: str, rows: DataFrame) -> DataFrame:
        """Save a state table for the next batch and return the stored rows."""
        return write_if_absent(rows, f"{self._after}/{name}")

    def carry_unchanged(self, name: str) -> None:
        """Copy a small state table from the previous batch, unchanged, for the next batch."""
        copy_fn = partial(self._files.copy, f"{self._before}/{name}")
        self._files.publish(f"{self._after}/{name}", copy_fn)

    def has_carried_value(self, name: str) -> bool:
        return self._files.exists(f"{self._before}/{name}.json")

    def carried_value(self, name: str, initial: Any = None) -> Any:
        """Return a JSON value saved by the previous batch, or ``initial`` for the first batch."""
        return (
            initial
            if self.is_first
            else self._files.read_json(f"{self._before}/{name}.json")
        )

    def carry_value(self, name: str, value: Any) -> Any:
        """Save JSON state and return the stored value, which may come from an earlier attempt."""
        self._files.publish_json(f"{self._after}/{name}.json", value)
        return self._files.read_json(f"{self._after}/{name}.json")
