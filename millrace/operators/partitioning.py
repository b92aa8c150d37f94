"""Partitioning helpers for size-checked broadcast joins and hot key splitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import BLOCK_ROWS_CONF, BROADCAST_ROWS_CONF, get_tuning_value

BLOCK = "_block"
LAST_BLOCK = "_last_block"

# Together these bound the sample size (about a million positions) and the number of boundaries.
MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32

_NUM_SALTS = 8


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table of at most ``row_count`` rows is small enough to broadcast."""
    return row_count <= get_tuning_value(spark, BROADCAST_ROWS_CONF)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A narrow lookup table with one row per key and at most ``row_count`` rows."""

    table: DataFrame
    keys: Sequence[str]
    row_count: int

    def join_to(self, df: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join the table to ``df``, using a broadcast join if it fits and a shuffle join otherwise.

        The shuffle is salted with the ``spread_by`` column. This reduces skew from hot keys and,
        since no later step can reuse the partitioning, lets AQE split partitions that remain large.
        """
        if fits_broadcast(df.sparkSession, self.row_count):
            return df.join(F.broadcast(self.table), list(self.keys), how)
        salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def count_scan_tasks(table: DataFrame) -> int:
    """Return the number of tasks Spark plans to scan a stored table, as a proxy for its size."""
    return table.rdd.getNumPartitions()


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if its scan would use at most half of them."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if 2 * count_scan_tasks(table) <= cores else table


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], position: Column, row_count: int | None = None
) -> DataFrame | None:
    """Split each key that is too large for one task into blocks of consecutive ``position``.

    Adds ``BLOCK``, the zero-based block index within a key in ``position`` order, and
    ``LAST_BLOCK``, which is 0 for unsplit keys. Null positions go to block 0, and no later block is
    empty. Returns ``None`` if no key needs splitting.

    As in range partitioning, the boundaries come from a sample. They only affect load balancing:
    every row is kept, and any choice of boundaries gives the same results.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    num_blocks = min(row_count // get_tuning_value(spark, BLOCK_ROWS_CONF), MAX_BLOCKS)
    if num_blocks < 2:
        return None

    # With at most about one boundary per block, collecting and broadcasting is safe at any scale.
    # Collecting also keeps the boundaries consistent across task retries and branches of a plan.
    collected = _sample_block_boundaries(
        df, keys, position, row_count // num_blocks
    ).toArrow()
    if collected.num_rows == 0:
        return None
    boundaries = spark.createDataFrame(collected)
    if keys:
        with_boundaries = null_safe_join(df, F.broadcast(boundaries), keys, "left")
    else:
        with_boundaries = df.withColumn("_cuts", boundaries.scalar())
    max_boundaries = max(len(key_boundaries) for key_boundaries in collected["_cuts"])
    return _assign_blocks(with_boundaries, position, max_boundaries)


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], position: Column, block_rows: int
) -> DataFrame:
    """Return each hot key's sorted boundaries, about ``block_rows`` rows apart, as ``_cuts``."""
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    boundaries = F.filter(
        "_sample", lambda _, index: (index > 0) & (index % stride == 0)
    )
    return (
        df.select(*keys, position.alias("_position"))
        .sample(stride / block_rows, seed=0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_sample"))
        .filter(F.size("_sample") > stride)
        .select(*keys, F.array_distinct(boundaries).alias("_cuts"))
    )


def _assign_blocks(df: DataFrame, position: Column, max_boundaries: int) -> DataFrame:
    """Assign blocks by binary search, counting the ``_cuts`` at or below each row's position.

    The search is unrolled to stay in whole-stage codegen. Filter on ``LAST_BLOCK`` rather than on
    ``BLOCK``: pushing a predicate through these steps would double its size at each one.
    """
    block = F.col(BLOCK)
    df = df.withColumns(
        {BLOCK: F.lit(0), LAST_BLOCK: F.coalesce(F.array_size("_cuts"), F.lit(0))}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        boundary_reached = F.get("_cuts", block + (step - 1)) <= position
        df = df.withColumn(BLOCK, block + F.when(boundary_reached, step).otherwise(0))
    return df.drop("_cuts")
