"""Count-based buffering: each lane flushes records in full groups and buffers the remainder.

A lane's records are never collected. Each record gets its queue position in ``place``, and the
queue length determines which positions belong to full groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions import folds
from millrace.functions.integers import truncating_div
from millrace.functions.nulls import require_non_null
from millrace.operators.partitioning import Lookup
from millrace.operators.scan import with_running_aggregates

LANES = 64
THRESHOLD = 2


class Queues(NamedTuple):
    """Pending ``records`` with their ``lane`` and ``place``, and each lane's ``length``.

    Lengths are cumulative: they count every record ever enqueued in the lane.
    """

    records: DataFrame
    lengths: DataFrame


def assign_round_robin(
    records: DataFrame, lanes: int = LANES, threshold: int = THRESHOLD
) -> DataFrame:
    """Assign lanes round-robin by ``seq``, adding ``lane``, ``flush_no`` and ``is_released``."""
    require_at_least(1, lanes=lanes, threshold=threshold)
    row_count = records.count()
    validated = records.withColumn("seq", require_non_null("seq"))
    numbered = with_running_aggregates(
        validated, {"_turn": folds.count()}, order=["seq"], row_count=row_count
    )
    row_index = F.col("_turn") - 1
    assigned = numbered.withColumns(
        {
            "lane": (row_index % lanes).cast("int"),
            "place": truncating_div(row_index, lanes),
            "length": truncating_div(row_count - 1 - row_index % lanes, lanes) + 1,
        }
    )
    return _with_flushes(assigned, threshold).drop("_turn", "place")


def assign_lanes(records: DataFrame, column: str, lanes: int) -> DataFrame:
    """Add ``lane``: the integer ``column`` modulo ``lanes``, never negative."""
    return records.withColumn("lane", F.pmod(column, F.lit(lanes)).cast("int"))


def enqueue(
    records: DataFrame,
    queues: Queues | None = None,
    order: Sequence[str] = ("seq",),
    row_count: int | None = None,
) -> Queues:
    """Append records to the queue for their ``lane``, creating the queues if none are given."""
    entries = records.withColumns(
        {order[0]: require_non_null(order[0]), "length": F.lit(1).cast("long")}
    )
    if queues is not None:
        # A lane's previous length has a null sort key, so it sorts before the new records.
        entries = entries.unionByName(queues.lengths, allowMissingColumns=True)
    aggregates = {"place": folds.total(F.col("length"))}
    queued_records = (
        with_running_aggregates(
            entries, aggregates, order=order, keys=["lane"], row_count=row_count
        )
        .filter(F.col(order[0]).isNotNull())
        .withColumn("place", F.col("place") - 1)
        .drop("length")
    )
    return Queues(
        (
            queued_records
            if queues is None
            else queued_records.unionByName(queues.records, allowMissingColumns=True)
        ),
        entries.groupBy("lane").agg(F.sum("length").alias("length")),
    )


def restore_queues(saved_buffers: DataFrame, lanes: int) -> Queues:
    """Restore queues from (``old_lane``, ``held``) buffers saved with any number of lanes.

    Buffers that map to the same lane are concatenated in ``old_lane`` order. Null arrays and
    elements are skipped.
    """
    records = (
        saved_buffers.select(
            "old_lane", F.posexplode("held").alias("_index", "_record")
        )
        .filter(F.col("_record").isNotNull())
        .select("old_lane", "_index", "_record.*")
    )
    queues = enqueue(
        assign_lanes(records, "old_lane", lanes), order=["old_lane", "_index"]
    )
    return Queues(queues.records.drop("old_lane", "_index"), queues.lengths)


def flush_full_groups(queues: Queues, lanes: int, threshold: int) -> DataFrame:
    """Return queued records with ``flush_no`` and ``is_released``, releasing every full group."""
    length_lookup = Lookup(queues.lengths, ["lane"], row_count=lanes)
    return _with_flushes(
        length_lookup.join_to(queues.records, spread_by="place"), threshold
    )


def _with_flushes(queued_records: DataFrame, threshold: int) -> DataFrame:
    flush_no = truncating_div(F.col("place"), threshold)
    full_group_count = truncating_div(F.col("length"), threshold)
    flush_columns = {"flush_no": flush_no, "is_released": flush_no < full_group_count}
    return queued_records.withColumns(flush_columns).drop("length")
