"""Running aggregates that stay parallel on skewed or unkeyed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.folds import Reducer
from millrace.operators.partitioning import (
    BLOCK,
    LAST_BLOCK,
    null_safe_join,
    split_hot_keys,
)


def with_running_aggregates(
    df: DataFrame,
    reducers: Mapping[str, Reducer],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    descending: bool = False,
    exclusive: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add a running aggregate column per reducer, partitioned by ``keys`` and sorted by ``order``.

    A plain window would sort a hot key in a single task. Instead, hot keys are split into blocks;
    each block is scanned independently and merged with the aggregate of all preceding blocks. Rows
    are still shuffled only once, but they are read up to four times, so ``pin`` an expensive input.

    Block boundaries fall between values of the first ``order`` column. Nulls sort first in either
    direction, and ``descending`` requires integer columns. ``exclusive`` excludes the current row,
    so each key's first row gets null. Passing ``row_count`` saves one pass over the data.
    """
    # A computed sort key would be shuffled and sorted as an extra column alongside its source.
    sort_cols = [
        F.desc_nulls_first(name) if descending else F.col(name) for name in order
    ]
    running_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )

    position = F.bitwise_not(order[0]) if descending else F.col(order[0])
    split_df = split_hot_keys(df, keys, position, row_count)
    if split_df is None:
        # No skew detected: each key (or the whole input, if unkeyed) fits in a block or two.
        key_window = running_window.partitionBy(*keys)
        return df.withColumns(
            {
                name: reducer.aggregate(reducer.value).over(key_window)
                for name, reducer in reducers.items()
            }
        )

    block_window = running_window.partitionBy(*keys, BLOCK)
    scanned_df = split_df.withColumns(
        {
            name: reducer.aggregate(reducer.value).over(block_window)
            for name, reducer in reducers.items()
        }
    )
    prefixes_df = F.broadcast(_compute_block_prefixes(split_df, reducers, keys))
    return (
        null_safe_join(scanned_df, prefixes_df, [*keys, BLOCK], "left")
        .withColumns(
            {
                name: reducer.merge(F.col(_carry_column_name(name)), F.col(name))
                for name, reducer in reducers.items()
            }
        )
        .drop(BLOCK, LAST_BLOCK, *map(_carry_column_name, reducers))
    )


def _compute_block_prefixes(
    split_df: DataFrame, reducers: Mapping[str, Reducer], keys: Sequence[str]
) -> DataFrame:
    """For each block of a split key, aggregate that key's preceding blocks.

    There is one row per split point plus one per split key, so ``MAX_BLOCKS`` bounds the size of
    both this window and the broadcast result.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        reducer.aggregate(F.col(name))
        .over(preceding_window)
        .alias(_carry_column_name(name))
        for name, reducer in reducers.items()
    ]
    return (
        split_df.filter(F.col(LAST_BLOCK) > 0)
        .groupBy(*keys, BLOCK)
        .agg(
            *(
                reducer.aggregate(reducer.value).alias(name)
                for name, reducer in reducers.items()
            )
        )
        .select(*keys, BLOCK, *prefix_cols)
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
