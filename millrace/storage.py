"""Shared storage: scratch space, DataFrame checkpointing and file operations that Spark lacks."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return posixpath.join(get_shared_root(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    temp_dir = new_scratch_path(spark, label)
    fs = HadoopFileSystem(spark, temp_dir)
    fs.make_folder(temp_dir)
    try:
        yield temp_dir
    finally:
        fs.remove_own_folder(temp_dir)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``path``.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def numbered(self, directory: str, prefix: str = "") -> list[int]:
        """Return the sorted numeric suffixes of ``<prefix><number>`` entries in ``directory``."""
        suffixes = (
            name[len(prefix) :]
            for name in self.names(directory)
            if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def last_number(self, directory: str, prefix: str = "") -> int:
        """Return the highest suffix among ``<prefix><number>`` entries, or -1 if there are none."""
        return max(self.numbered(directory, prefix), default=-1)

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))
            self._made.add(directory)

    def remove_own_folder(self, directory: str) -> None:
        """Delete ``directory`` only if this instance created it."""
        if directory in self._made:
            self._system.delete(self._path(directory), True)
            self._made.remove(directory)

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or directory byte for byte, without running a Spark job."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        copy_args = (self._system, self._path(source), self._system, self._path(target))
        delete_source = False
        if not file_util.copy(*copy_args, delete_source, self._system.getConf()):
            raise OSError(f"could not copy {source} to {target}")

    def publish(
        self,
        target: str,
        write: Callable[[str], None],
        should_commit: Callable[[], bool] = lambda: True,
    ) -> None:
        """Call ``write`` on a hidden staging path, then atomically rename it to ``target``.

        An existing ``target`` is never overwritten, so retries are idempotent. ``write`` still runs
        in that case, because a stateful stream only commits batches that were consumed.
        The staged output is discarded if ``should_commit`` returns False.
        """
        staging_path = posixpath.join(
            posixpath.dirname(target), f"_draft-{uuid.uuid4().hex}"
        )
        try:
            write(staging_path)
            if should_commit() and not self.exists(target):
                self.rename(staging_path, target)
                self._made.add(target)
        finally:
            self._system.delete(self._path(staging_path), True)

    def publish_json(self, target: str, value: Any) -> None:
        def write_json(staging_path: str) -> None:
            stream = self._system.create(self._path(staging_path), False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

        self.publish(target, write_json)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
