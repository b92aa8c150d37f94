"""Sums and rankings per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.functions import folds
from millrace.functions.integers import exact_sum, narrow, widen
from millrace.functions.nulls import require_non_null
from millrace.operators.scan import with_running_aggregates


def drop_null_rows(
    df: DataFrame, *columns: str, exempt: Column | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``columns``, unless they match ``exempt``.

    Unlike ``dropna``, this filter is pushed down to the scan.
    """
    for column in columns:
        is_not_null = F.col(column).isNotNull()
        df = df.filter(is_not_null if exempt is None else is_not_null | exempt)
    return df


def grouped_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the exact ``total`` per key, skipping rows with a null key or value."""
    return (
        drop_null_rows(df, key, value)
        .groupBy(key)
        .agg(exact_sum(F.col(value)).alias("total"))
    )


def running_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each row's ``seq``, key and exact per-key ``running_total``, summed in ``seq`` order.

    Rows with a null key or value are skipped.
    """
    totals = with_running_aggregates(
        drop_null_rows(df, key, value).withColumn("seq", require_non_null("seq")),
        {"running_total": folds.total(widen(F.col(value)))},
        order=["seq"],
        keys=[key],
    )
    return totals.select(
        "seq", key, narrow(F.col("running_total")).alias("running_total")
    )


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the top ``places`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled
    in full to a single task.
    """
    require_at_least(1, places=places)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= places)
