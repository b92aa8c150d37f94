"""Test helpers for building DataFrames, feeding file streams and comparing results with SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.files import read_record_stream
from millrace.sources.tables import SCHEMAS
from millrace.streaming.feedback import FeedbackChannel
from millrace.streaming.job import StreamJob

EVENTS_SCHEMA = "seq bigint, ts_ms bigint, event_key string"
RECEIVED_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, received_at timestamp"


def from_epoch_ms(ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def numbered(rows: Iterable[tuple], first: int = 0) -> list[tuple]:
    """Prepend a ``seq`` number to each row, starting at ``first``."""
    return [(seq, *row) for seq, row in enumerate(rows, first)]


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of row tuples, preserving duplicates and ignoring order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_sorted_lines(output_dir: str | Path) -> list[str]:
    """Return the sorted lines of all Spark part files under ``output_dir``."""
    texts = (path.read_bytes().decode() for path in Path(output_dir).rglob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit file to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def crash_before_commit(job: StreamJob) -> None:
    """Run a keyed stateful job and inject a failure after a batch finishes all its writes."""
    original_send = FeedbackChannel.send

    def send_and_fail(*args):
        original_send(*args)
        raise RuntimeError("planned failure")

    with patch.object(FeedbackChannel, "send", send_and_fail):
        with pytest.raises(StreamingQueryException, match="planned failure"):
            job.drain()


class StreamInputDir:
    """An input directory exposed as the streaming DataFrame ``stream``."""

    def __init__(self, spark: SparkSession, parent: Path, schema: str) -> None:
        self.folder = parent / "inbox"
        self.folder.mkdir(parents=True)
        self.stream = read_record_stream(spark, str(self.folder), schema)
        self._schema = schema
        self._files = 0

    def add(self, rows: list[tuple]) -> None:
        """Write one input file. Rows are reversed because results must not depend on row order."""
        self._files += 1
        path = self.folder / f"{self._files}.parquet"
        pq.write_table(to_arrow_table(rows[::-1], self._schema), path)

    def feed(self, job: StreamJob, *batches: list[tuple]) -> None:
        """Process each list of rows as one micro-batch, stopping the job after each."""
        for rows in batches:
            self.add(rows)
            job.drain()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return pa.table(connection.sql(sql))


def arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: Path) -> None:
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    actual_rows = to_multiset(arrow_to_tuples(result))
    expected_rows = to_multiset(arrow_to_tuples(expected))
    assert not actual_rows - expected_rows, "unexpected rows"
    assert not expected_rows - actual_rows, "missing rows"
