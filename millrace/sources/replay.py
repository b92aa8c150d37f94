"""Replay a stored table as a file stream, for backfills and restart testing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.partitioning import count_scan_tasks
from millrace.session import DELIVERY_ROWS_CONF, get_tuning_value
from millrace.sources.files import read_record_stream
from millrace.storage import HadoopFileSystem, temporary_folder

MIN_DELIVERIES = 3
# Each delivery has at least one file per core, unless the files would have fewer rows than this.
_MIN_FILE_ROWS = 20_000
# Maximum average number of deliveries a task may write to before the data is rebalanced.
_FILES_PER_TASK = 4


class RangeSplit(NamedTuple):
    """Each row's zero-based range index (``number``) and the table's total ``row_count``."""

    number: Column
    row_count: int


def split_by_range(table: DataFrame, order: Column, num_ranges: int) -> RangeSplit:
    """Split a table into ``num_ranges`` similarly sized ranges by ascending integer ``order``."""
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = F.percentile_approx(order, probabilities, accuracy=20 * num_ranges)
    bounds, row_count = table.agg(quantiles, F.count("*")).first()
    return RangeSplit(_count_bounds_below(order, (bounds or [])[:-1]), row_count)


class ReplaySource:
    """A table staged as sets of Parquet files (deliveries), exposed to ``stream`` one at a time.

    Each delivery is published with a single rename, regardless of its file count. Staging only
    shuffles large, unsorted tables, which would otherwise produce many small files.
    """

    def __init__(
        self, table: DataFrame, order: Column, num_deliveries: int, work_dir: str
    ) -> None:
        spark = table.sparkSession
        self._files = HadoopFileSystem(spark, work_dir)
        self._staged = f"{work_dir}/staged"
        self._inbox = f"{work_dir}/inbox"

        range_split = split_by_range(table, order, num_deliveries)
        rows_per_core = range_split.row_count // (
            num_deliveries * spark.sparkContext.defaultParallelism
        )
        deliveries_df = table.withColumn("delivery", range_split.number)
        if num_deliveries > _FILES_PER_TASK and _exceeds_file_limit(deliveries_df):
            deliveries_df = deliveries_df.hint("rebalance", "delivery")
        (
            deliveries_df.write.partitionBy("delivery")
            .option("maxRecordsPerFile", max(rows_per_core, _MIN_FILE_ROWS))
            .parquet(self._staged)
        )
        self._waiting = self._files.numbered(self._staged, "delivery=")
        if not self._waiting:
            # An empty table still triggers one micro-batch so that jobs can load their saved state.
            table.write.parquet(f"{self._staged}/delivery=0")
            self._waiting = [0]

        self._files.make_folder(self._inbox)
        self.stream = read_record_stream(spark, self._inbox, table.schema)

    @property
    def has_more(self) -> bool:
        return bool(self._waiting)

    def deliver(self) -> None:
        """Move the next pending delivery, if any, into the stream's input directory."""
        if self._waiting:
            delivery_id = self._waiting.pop(0)
            self._files.rename(
                f"{self._staged}/delivery={delivery_id}", f"{self._inbox}/{delivery_id}"
            )


@contextmanager
def staged_feed(
    table: DataFrame, order: Column, delivery_rows: int | None = None
) -> Iterator[ReplaySource]:
    """Yield a ``ReplaySource`` for ``table`` and delete its files on exit.

    The table is split by the non-null integer ``order`` into enough deliveries to hold about
    ``delivery_rows`` rows each, with a minimum of ``MIN_DELIVERIES``. ``delivery_rows`` defaults to
    the session's ``DELIVERY_ROWS_CONF`` value.
    """
    spark = table.sparkSession
    num_deliveries = math.ceil(
        table.count() / (delivery_rows or get_tuning_value(spark, DELIVERY_ROWS_CONF))
    )
    with temporary_folder(spark, "feed") as work_dir:
        yield ReplaySource(table, order, max(num_deliveries, MIN_DELIVERIES), work_dir)


def _count_bounds_below(
    order: Column, bounds: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending ``bounds`` below ``order``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    upper_branch = _count_bounds_below(order, bounds[mid + 1 :], offset + mid + 1)
    return F.when(order > bounds[mid], upper_branch).otherwise(
        _count_bounds_below(order, bounds[:mid], offset)
    )


def _exceeds_file_limit(deliveries_df: DataFrame) -> bool:
    file_count = (
        deliveries_df.select(F.spark_partition_id(), "delivery").distinct().count()
    )
    return file_count > _FILES_PER_TASK * count_scan_tasks(deliveries_df)
