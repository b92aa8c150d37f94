"""Publish on-time window counts and correct them afterwards with late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.firing import select_late_events, fired_counts, replay_events
from millrace.operators.watermarks import WatermarkPolicy
from millrace.sinks.keyed_table import KeyedTable

_KEYS = ["window_start_ms", "event_key"]


class PublishedCounts:
    """A table of window counts, ``counts``, stored alongside its late events.

    ``published_count`` is the originally published count; ``event_count`` is the corrected count.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._late_events = f"{base_path}/late_events"
        self.counts = KeyedTable(spark, f"{base_path}/counts", _KEYS)

    def publish(self, events: DataFrame, size_ms: int, policy: WatermarkPolicy) -> None:
        """Initialize the table with fired windows' on-time counts; store late events separately."""
        replayed = replay_events(events, size_ms, policy)
        select_late_events(replayed, size_ms).write.parquet(self._late_events)
        on_time_counts = fired_counts(replayed, size_ms, policy).select(
            *_KEYS, F.col("event_count").alias("published_count"), "event_count"
        )
        self.counts.upsert(on_time_counts, version=0)

    def merge_late_events(self) -> None:
        """Upsert corrected counts for the windows and keys that have late events.

        Counts are recomputed from ``published_count``, so the merge is idempotent.
        """
        late_counts = (
            self._spark.read.parquet(self._late_events).groupBy(*_KEYS).count()
        )
        published = F.zeroifnull("published_count")
        corrected = published + F.col("count")
        changes = (
            late_counts.join(self.counts.read(), _KEYS, "left")
            .filter(~corrected.eqNullSafe(F.col("event_count")))
            .select(
                *_KEYS,
                published.alias("published_count"),
                corrected.alias("event_count"),
            )
        )
        self.counts.upsert(changes, self.counts.next_version())
