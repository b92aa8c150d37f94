"""Atomic, idempotent streaming output with one ``batch=<n>`` partition per micro-batch.

Empty batches are skipped unless ``keep_empty`` is set, so an output directory grows with data
volume rather than job uptime.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.sinks.text import format_as_lines, format_line_column, write_lines
from millrace.storage import HadoopFileSystem

_BATCH_DIR_PREFIX = "batch="
# The leading underscore hides this directory from readers of the text output.
QUARANTINE_DIR = "_set_aside"


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet unless ``path`` exists, and return the stored rows."""
    spark = df.sparkSession
    HadoopFileSystem(spark, path).publish(path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def append_rows(
    df: DataFrame, output_dir: str, batch_id: int, keep_empty: bool = False
) -> DataFrame:
    """Append ``df`` as Parquet unless the batch is already written, and return its stored rows."""
    spark = df.sparkSession
    path = f"{output_dir}/{_BATCH_DIR_PREFIX}{batch_id}"
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    fs = HadoopFileSystem(spark, output_dir)
    fs.publish(
        path,
        observed_df.write.parquet,
        lambda: keep_empty or _may_have_rows(observation),
    )
    return (
        spark.read.schema(df.schema).parquet(path) if fs.exists(path) else df.limit(0)
    )


def append_lines(
    df: DataFrame, output_dir: str, batch_id: int, keep_empty: bool = False
) -> None:
    """Append records as ``(a,b)`` lines, or as plain values if they have a single field.

    Records containing an LF would span lines, so they are quarantined as Parquet in
    ``<output_dir>/_set_aside``.
    """
    is_multiline = format_line_column(df).contains("\n")
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(is_multiline).alias("broken"),
    )
    HadoopFileSystem(df.sparkSession, output_dir).publish(
        f"{output_dir}/{_BATCH_DIR_PREFIX}{batch_id}",
        partial(write_lines, format_as_lines(observed_df.filter(~is_multiline))),
        lambda: keep_empty or _may_have_rows(observation),
    )
    if observation.get.get("broken"):
        append_rows(df.filter(is_multiline), f"{output_dir}/{QUARANTINE_DIR}", batch_id)


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows that a job wrote to ``output_dir``."""
    return spark.read.parquet(output_dir).drop("batch")


def get_latest_batch_id(spark: SparkSession, output_dir: str) -> int:
    """Return the ID of the latest batch written to ``output_dir``, or -1 if there is none."""
    return HadoopFileSystem(spark, output_dir).last_number(
        output_dir, _BATCH_DIR_PREFIX
    )


def read_latest_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest batch written to ``output_dir``."""
    return spark.read.parquet(
        f"{output_dir}/{_BATCH_DIR_PREFIX}{get_latest_batch_id(spark, output_dir)}"
    )


def _may_have_rows(observation: Observation) -> bool:
    """Return True unless the observed row count is zero.

    Spark reports no count if it optimizes the observed step away, so such a batch is kept.
    """
    return observation.get.get("rows") != 0
