"""Counter source in which each lane generates its own sequence 0, 1, 2, ..."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.operators.scan import with_running_aggregates

# Ranges are chunked in two passes before being exploded, to keep intermediate arrays small.
_CHUNK_SIZES = (2**28, 2**14)


def explode_ranges(ranges: DataFrame) -> DataFrame:
    """Return one ``counter_value`` row for each integer in ``[first_value, next_value)``.

    Large ranges are split into chunks and distributed across all cores.
    """
    first = F.col("first_value")
    last = F.col("next_value") - 1
    chunks = ranges.filter(first <= last)
    for chunk_size in _CHUNK_SIZES:
        chunks = chunks.withColumn(
            "first_value",
            F.explode(F.sequence(first, last, F.lit(chunk_size).cast("long"))),
        ).withColumn("next_value", F.least("next_value", first + chunk_size))
    # Set the partition count explicitly, since AQE only sees the small pre-explode data size.
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions)
        .withColumn("counter_value", F.explode(F.sequence(first, last)))
        .drop("first_value", "next_value")
    )


def generate_counter_values(runs: DataFrame) -> DataFrame:
    """Generate the values emitted by each run, resuming where its lane's previous run ended."""
    emitted = F.col("emitted")
    ranges = with_running_aggregates(
        runs.filter(emitted > 0),
        {"next_value": folds.total(emitted)},
        order=["run_id"],
        keys=["lane_id"],
    ).withColumn("first_value", F.col("next_value") - emitted)
    return explode_ranges(ranges).select("lane_id", "counter_value", "run_id")
