"""Batch version of the buffered sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.buffering import LANES, THRESHOLD, assign_round_robin


def export_full_groups(
    records: DataFrame, output: str, num_lanes: int = LANES, threshold: int = THRESHOLD
) -> DataFrame:
    """Assign records to lanes round-robin, write them in one pass and return the released records.

    Full groups go to ``<output>/status=released`` and the remainder to ``<output>/status=held``.
    """
    status = F.when(F.col("is_released"), "released").otherwise("held")
    assigned = (
        assign_round_robin(records, num_lanes, threshold)
        .withColumn("status", status)
        .drop("is_released")
    )
    assigned.write.partitionBy("status").parquet(output)
    stored = records.sparkSession.read.schema(assigned.schema).parquet(output)
    return stored.filter(F.col("status") == "released").drop("status")
