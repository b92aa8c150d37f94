"""A feedback loop that passes rows from one micro-batch to the next as streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import HadoopFileSystem


class FeedbackChannel:
    """A checkpoint subdirectory that a job both writes to and reads as a second streaming source.

    A running job re-lists its input files for every batch, so rows sent by one batch trigger the
    next even without other input, and are processed in exactly that batch.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str) -> None:
        self._spark = spark
        self._folder = f"{checkpoint}/feedback"
        self._schema = schema
        self._files = HadoopFileSystem(spark, checkpoint)

    def follow(self) -> DataFrame:
        self._files.make_folder(self._folder)
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._folder, recursiveFileLookup=True)

    def send(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` for ``batch_id`` and delete feedback consumed by committed batches."""
        self._files.publish(f"{self._folder}/{batch_id}", df.write.parquet)
        for existing_id in self._files.numbered(self._folder):
            if existing_id < batch_id - 1:
                self._files.remove_own_folder(f"{self._folder}/{existing_id}")

    def sent_by(self, batch_id: int) -> DataFrame | None:
        path = f"{self._folder}/{batch_id}"
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(path) if self._files.exists(path) else None
