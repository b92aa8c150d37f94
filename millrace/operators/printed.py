"""Parse and audit the printed output of running-sum and counter jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import counter_value, pair_key, pair_value


def get_latest_totals(output_lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``total`` of the latest ``(key,total)`` line per job and key."""
    line = F.col("line")
    return (
        output_lines.withColumns(
            {"record_key": pair_key(line), "total": pair_value(line)}
        )
        .filter(F.col("total").isNotNull())
        .groupBy("job_id", "record_key")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("total", "line_no").alias("total"),
        )
    )


def find_malformed_lines(output_lines: DataFrame) -> DataFrame:
    """Return rows whose line is neither a ``(key,total)`` pair nor a counter value."""
    line = F.col("line")
    return output_lines.filter(pair_value(line).isNull() & counter_value(line).isNull())


def audit_counters(output_lines: DataFrame) -> DataFrame:
    """Count missing and duplicate values in the sequence 0, 1, 2, ... per job and lane.

    A row that was ingested twice has the same ``line_no`` and does not count as a duplicate.
    """
    value_counts = (
        output_lines.withColumn("number", counter_value(F.col("line")))
        .filter(F.col("number").isNotNull())
        .groupBy("job_id", "lane", "number")
        .agg(F.count_distinct("line_no").alias("times"))
    )
    line_count = F.sum("times")
    next_value = F.max("number") + 1
    distinct_count = F.count("*")
    return (
        value_counts.groupBy("job_id", "lane")
        .agg(
            line_count.alias("printed"),
            next_value.alias("next_value"),
            (line_count - distinct_count).alias("repeats"),
            (next_value - distinct_count).alias("missing"),
        )
        .withColumn("exactly_once", (F.col("repeats") == 0) & (F.col("missing") == 0))
    )
