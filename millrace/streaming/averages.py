"""Streaming count-window averages. State is kept only for keys with an incomplete group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.operators.averages import (
    GROUP_SIZE,
    average_complete_groups,
    group_readings,
    get_incomplete_groups,
)
from millrace.operators.buffering import LANES, THRESHOLD, assign_lanes
from millrace.streaming.buffering import buffer_batch, carry_forward_buffers
from millrace.streaming.job import BatchwiseJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.stateful import STATE_COL, stateful_job

_GROUP_STATE_SCHEMA = "held_count bigint, held_sum bigint"


def average_job(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    size: int = GROUP_SIZE,
    saved: DataFrame | None = None,
    key: str = "key_id",
    value: str = "amount",
) -> BatchwiseJob:
    """Build a job that emits the integer mean of every ``size`` readings per key.

    Results go to ``<output>/table`` as rows and to ``<output>/lines`` as ``(key,average)`` lines.
    ``saved`` is the initial state for a new job, as returned by ``stateful.read_state``: the key,
    ``held_count`` and ``held_sum``. It can also be used to resume with a different ``size``.
    """
    require_at_least(1, size=size)

    def process_batch(
        batch: MicroBatch, _input_df: DataFrame, _state_df: DataFrame
    ) -> DataFrame:
        groups = _group_batch(batch, size, key, value)
        averages = average_complete_groups(groups, key).drop("group_no")
        batch.meanwhile(batch.emit, averages, f"{output}/table")
        batch.meanwhile(
            batch.emit_lines, averages.select(key, "average"), f"{output}/lines"
        )
        return get_incomplete_groups(groups, key)

    options = {"outputs": [output], "settings": {"size": size}, "saved": saved}
    return stateful_job(
        readings, key, _GROUP_STATE_SCHEMA, process_batch, checkpoint, **options
    )


def buffered_average_job(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    size: int = GROUP_SIZE,
    lanes: int = LANES,
    threshold: int = THRESHOLD,
) -> BatchwiseJob:
    """Build a job that writes averages through the buffered sink, assigning lanes by key.

    Both stages share a single checkpoint.
    """
    require_at_least(1, size=size, lanes=lanes, threshold=threshold)

    def process_batch(
        batch: MicroBatch, _input_df: DataFrame, state_df: DataFrame
    ) -> DataFrame:
        if not (batch.tallies["records"] or batch.is_first):
            carry_forward_buffers(batch)
            return state_df
        groups = _group_batch(batch, size, "key_id", "amount")
        averages = assign_lanes(
            average_complete_groups(groups).drop("group_no"), "key_id", lanes
        )
        batch.meanwhile(
            batch.emit, buffer_batch(batch, averages, lanes, threshold), output
        )
        return get_incomplete_groups(groups)

    settings = {"size": size, "lanes": lanes, "threshold": threshold}
    options = {"outputs": [output], "settings": settings, "every_batch": True}
    return stateful_job(
        readings, "key_id", _GROUP_STATE_SCHEMA, process_batch, checkpoint, **options
    )


def _group_batch(batch: MicroBatch, size: int, key: str, value: str) -> DataFrame:
    """Group the batch's readings and the incomplete groups from state in a single scan."""
    groups = group_readings(
        batch.rows, size, F.col(STATE_COL), key, value, batch.tallies["rows"]
    )
    return batch.cache(groups)
