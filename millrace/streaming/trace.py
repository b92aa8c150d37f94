"""Trace a stream's watermark to see which events advance it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.events import drop_incomplete_events
from millrace.operators.watermark_reports import trace_watermarks
from millrace.operators.watermarks import WatermarkPolicy
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch

_MAX_WATERMARK_EVENTS_STATE = "leading_events"


def trace_job(
    events: DataFrame, policy: WatermarkPolicy, output: str, checkpoint: str
) -> BatchwiseJob:
    """Append each event to ``output`` with the ``watermark_ms`` in effect after processing it.

    Of the earlier events, only those with the highest candidate watermarks affect the result.
    They are kept in state and replayed before each batch.
    """

    def process_batch(batch: MicroBatch) -> None:
        combined_df = batch.rows.withColumn("_is_new", F.lit(True)).unionByName(
            batch.carried(_MAX_WATERMARK_EVENTS_STATE, events.schema),
            allowMissingColumns=True,
        )
        traced_df = trace_watermarks(combined_df, {"watermark_ms": policy})
        batch.emit(traced_df.filter("_is_new").drop("_is_new"), output)
        batch.carry(
            _MAX_WATERMARK_EVENTS_STATE,
            _get_max_watermark_events(combined_df.drop("_is_new"), policy),
        )

    options = {
        "outputs": [output],
        "settings": policy.settings,
        "order": policy.position,
    }
    return BatchwiseJob(
        drop_incomplete_events(events), checkpoint, process_batch, **options
    )


def _get_max_watermark_events(events: DataFrame, policy: WatermarkPolicy) -> DataFrame:
    """Return the event with the highest candidate watermark.

    For periodic policies, also return the highest before the last tick, which may still be open.
    """
    max_event_df = events.orderBy(policy.offer.desc()).limit(1)
    if policy.tick_ms is None:
        return max_event_df
    completed_ticks_df = events.filter(
        policy.position < events.agg(F.max(policy.position)).scalar()
    )
    return max_event_df.unionByName(
        completed_ticks_df.orderBy(policy.offer.desc()).limit(1)
    )
