"""A job's checkpoint directory, holding Spark's offset and commit logs alongside job state."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import HadoopFileSystem

# Batch ID for the backfill of historical data, which precedes the stream's first batch.
BACKFILL_BATCH_ID = -1


class Checkpoint:
    """Access to a job's checkpoint directory.

    Reads never modify the checkpoint, so a stopped job can be inspected and then resumed.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir
        self.files = HadoopFileSystem(spark, checkpoint_dir)
        self._spark = spark
        self._settings_file = f"{checkpoint_dir}/carried/settings.json"
        self._end_marker = f"{checkpoint_dir}/carried/finished.json"
        self._backfill_marker = f"{checkpoint_dir}/carried/backfilled.json"

    @property
    def is_new(self) -> bool:
        return (
            self.files.last_number(f"{self.folder}/offsets") < 0
            and not self.is_backfilled
        )

    @property
    def is_backfilled(self) -> bool:
        return self.files.exists(self._backfill_marker)

    @property
    def is_finished(self) -> bool:
        return self.files.exists(self._end_marker)

    def mark_backfilled(self) -> None:
        self.files.publish_json(self._backfill_marker, BACKFILL_BATCH_ID)

    def mark_finished(self) -> int:
        """Mark the input as complete and return the ID of the final batch."""
        batch_id = self._last_commit() + 1
        self.files.publish_json(self._end_marker, batch_id)
        return batch_id

    def last_batch(self) -> int:
        """Return the ID of the batch whose state the job would resume from."""
        batch_id = (
            self.files.read_json(self._end_marker)
            if self.is_finished
            else self._last_commit()
        )
        if batch_id < 0:
            raise FileNotFoundError(f"no batch has been committed in {self.folder}")
        return batch_id

    def carried_folder(self, batch_id: int) -> str:
        """Return the state directory for ``batch_id``."""
        return f"{self.folder}/carried/{batch_id}"

    def read_carried(self, state_name: str) -> DataFrame:
        return self._spark.read.parquet(
            f"{self.carried_folder(self.last_batch())}/{state_name}"
        )

    def read_settings(self) -> dict[str, Any]:
        return self.files.read_json(self._settings_file)

    def hold_to(self, settings: dict[str, Any]) -> None:
        """Save ``settings`` on the first run, and raise ``ValueError`` if they later differ."""
        if not self.files.exists(self._settings_file):
            self.files.publish_json(self._settings_file, settings)
        elif (saved_settings := self.read_settings()) != settings:
            raise ValueError(
                f"the checkpoint was written with {saved_settings}, not {settings}"
            )

    def _last_commit(self) -> int:
        return self.files.last_number(f"{self.folder}/commits")
