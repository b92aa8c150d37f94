"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.arguments import require_at_least
from millrace.storage import HadoopFileSystem

DELETED_COL = "_deleted"
_VERSION_COL = "_version"


class KeyedTable:
    """A versioned, single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed rows to ``changes/<version>``, and reads return the latest row
    for each key. Every ``compact_every`` upserts, the table is compacted into
    ``snapshots/<version>``, which caps the number of directories a read must merge. Directories are
    published atomically and are immutable, so writing a version is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        require_at_least(1, compact_every=compact_every)
        self.folder = table_dir
        self.keys = list(keys)
        self._spark = spark
        self._files = HadoopFileSystem(spark, table_dir)
        self._changes = f"{table_dir}/changes"
        self._snapshots = f"{table_dir}/snapshots"
        self._compact_every = compact_every
        self._written_schema: StructType | None = None

    def next_version(self) -> int:
        return max(map(self._files.last_number, (self._changes, self._snapshots))) + 1

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes`` (one row per key), deleting keys where ``DELETED_COL`` is true."""
        is_deleted = (
            F.col(DELETED_COL).eqNullSafe(True)
            if DELETED_COL in changes.columns
            else F.lit(False)
        )
        self._write(changes, self._changes, version, is_deleted)
        if len(self._parts(version)) > self._compact_every:
            self.replace(self.read(version), version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents with a snapshot of ``df``."""
        self._write(df, self._snapshots, version, F.lit(False))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._merge(
            self._parts(self.next_version() - 1 if version is None else version)
        )

    def changed_rows(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the upsert at ``version``."""
        return self._merge([f"{self._changes}/{version}"])

    def prune(self, oldest: int) -> None:
        """Delete directories this instance wrote that only versions before ``oldest`` need."""
        snapshot_version = self._base(oldest)
        for parent_dir, min_version in (
            (self._snapshots, snapshot_version),
            (self._changes, snapshot_version + 1),
        ):
            for version in self._files.numbered(parent_dir):
                if version < min_version:
                    self._files.remove_own_folder(f"{parent_dir}/{version}")

    def _write(
        self, df: DataFrame, parent_dir: str, version: int, is_deleted: Column
    ) -> None:
        versioned_df = df.withColumns(
            {_VERSION_COL: F.lit(version).cast("long"), DELETED_COL: is_deleted}
        )
        self._files.publish(f"{parent_dir}/{version}", versioned_df.write.parquet)
        self._written_schema = versioned_df.schema

    def _base(self, version: int) -> int:
        return max(
            (v for v in self._files.numbered(self._snapshots) if v <= version),
            default=-1,
        )

    def _parts(self, version: int) -> list[str]:
        """Return the paths of the latest snapshot and subsequent changes, up to ``version``."""
        snapshot_version = self._base(version)
        change_versions = (
            v
            for v in self._files.numbered(self._changes)
            if snapshot_version < v <= version
        )
        snapshot_paths = (
            [f"{self._snapshots}/{snapshot_version}"] if snapshot_version >= 0 else []
        )
        return snapshot_paths + [f"{self._changes}/{v}" for v in change_versions]

    def _merge(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        df = self._spark.read.load(paths, "parquet", self._written_schema)
        if len(paths) > 1:
            value_cols = [name for name in df.columns if name not in self.keys]
            latest_values = [
                F.max_by(name, _VERSION_COL).alias(name) for name in value_cols
            ]
            df = df.groupBy(*self.keys).agg(*latest_values).select(*df.columns)
        return df.filter(~F.col(DELETED_COL)).drop(_VERSION_COL, DELETED_COL)
