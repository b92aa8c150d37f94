"""Integer averages over tumbling count windows of each key's readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions.integers import exact_sum, truncating_div
from millrace.functions.nulls import require_non_null
from millrace.operators.aggregate import drop_null_rows, top_n_per_group
from millrace.operators.partitioning import BLOCK, LAST_BLOCK, split_hot_keys

GROUP_SIZE = 2


def group_readings(
    readings: DataFrame,
    size: int,
    state: DataFrame | Column | None = None,
    key: str = "key_id",
    value: str = "amount",
    row_count: int | None = None,
) -> DataFrame:
    """Sum each key's readings in consecutive groups of ``size``, including incomplete groups.

    ``state`` seeds keys with a partial first group (``held_count``, ``held_sum``). A group saved
    with a larger size may already be full; the key's next reading then completes it. Readings are
    shuffled once, as hot keys are split at group boundaries. Passing ``row_count`` saves one pass.

    If the state rows are in the same table as the readings, pass ``state`` as a struct column that
    holds the state and its key and is null for readings. Each pass then scans that table only once.
    """
    require_at_least(1, size=size)
    entries = _union_readings_with_state(readings, state, key, value)
    slot_count = F.when(
        F.col("seq").isNull(), F.least("held_count", F.lit(size - 1))
    ).otherwise(1)
    entries = entries.withColumn("_slots", slot_count)

    split_entries = split_hot_keys(entries, [key], F.col("seq"), row_count)
    if split_entries is None:
        partition_keys, block_offset = [key], F.lit(0)
    else:
        entries = _align_blocks_to_groups(split_entries, key, size)
        partition_keys = [key, BLOCK]
        block_offset = F.col(BLOCK)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = block_offset + F.sum("_slots").over(running_window)
    return (
        entries.withColumn(
            "group_no", truncating_div(F.greatest(position - 1, F.lit(0)), size)
        )
        .groupBy(*partition_keys, "group_no")
        .agg(
            F.max("seq").alias("seq"),
            F.sum("held_count").alias("reading_count"),
            exact_sum(F.col("held_sum")).alias("total"),
        )
        .drop(BLOCK)
        .withColumn(
            "is_complete", F.col("seq").isNotNull() & (F.col("reading_count") >= size)
        )
    )


def average_complete_groups(groups: DataFrame, key: str = "key_id") -> DataFrame:
    """Return each complete group's ``average``, truncated toward zero, and its last ``seq``."""
    average = truncating_div(F.col("total"), F.col("reading_count"))
    return groups.filter("is_complete").select(
        "seq", key, "group_no", "reading_count", average.alias("average")
    )


def get_incomplete_groups(groups: DataFrame, key: str = "key_id") -> DataFrame:
    """Return the incomplete groups in the state schema that ``group_readings`` accepts."""
    return groups.filter(~F.col("is_complete")).select(
        key,
        F.col("reading_count").alias("held_count"),
        F.col("total").alias("held_sum"),
    )


def count_window_average(
    readings: DataFrame,
    size: int = GROUP_SIZE,
    key: str = "key_id",
    value: str = "amount",
) -> DataFrame:
    """Return the key, ``group_no``, ``last_seq`` and ``average`` of each complete count window."""
    groups = group_readings(readings, size, key=key, value=value)
    return average_complete_groups(groups, key).select(
        key, "group_no", F.col("seq").alias("last_seq"), "average"
    )


def _union_readings_with_state(
    readings: DataFrame, state: DataFrame | Column | None, key: str, value: str
) -> DataFrame:
    """Union readings, as groups of one, with state rows, whose null ``seq`` sorts first."""
    reading_columns = {
        key: F.col(key),
        "seq": require_non_null("seq"),
        "held_count": F.lit(1).cast("long"),
        "held_sum": F.col(value),
    }
    if isinstance(state, Column):
        is_state = state.isNotNull()
        state_struct = state.withField("seq", F.lit(None))
        return drop_null_rows(readings, key, value, exempt=is_state).select(
            [
                F.when(is_state, state_struct[name])
                .otherwise(reading_columns[name])
                .alias(name)
                for name in reading_columns
            ]
        )
    entries = drop_null_rows(readings, key, value).select(
        [column.alias(name) for name, column in reading_columns.items()]
    )
    return (
        entries
        if state is None
        else entries.unionByName(state, allowMissingColumns=True)
    )


def _align_blocks_to_groups(split_entries: DataFrame, key: str, size: int) -> DataFrame:
    """Move each block boundary back to a group start and set ``BLOCK`` to the block's slot offset.

    Only the last ``size`` readings of each block are shuffled to find the boundaries. There is one
    boundary row per block, so ``MAX_BLOCKS`` bounds the windows and broadcasts here.
    """
    block_keys = [key, BLOCK]
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    hot_key_rows = split_entries.filter(F.col(LAST_BLOCK) > 0)
    block_ends = hot_key_rows.groupBy(*block_keys).agg(
        F.sum(F.sum("_slots")).over(key_window).alias("_end")
    )
    block_tails = top_n_per_group(hot_key_rows, block_keys, [F.desc("seq")], size).join(
        F.broadcast(block_ends), block_keys
    )
    offset = F.col("_end") - F.col("place")
    is_group_start = F.col("seq").isNotNull() & (offset > 0) & (offset % size == 0)
    boundary_offset = F.max(F.when(is_group_start, offset))
    boundaries = block_tails.groupBy(*block_keys).agg(
        F.max(F.when(is_group_start, F.col("seq"))).alias("_cut"),
        boundary_offset.alias("_own"),
        F.max(boundary_offset)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
    )
    aligned_offset = F.when(F.col("seq") >= F.col("_cut"), F.col("_own")).otherwise(
        F.zeroifnull("_earlier")
    )
    return split_entries.join(F.broadcast(boundaries), block_keys, "left").withColumn(
        BLOCK, aligned_offset
    )
