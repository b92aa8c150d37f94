"""Batch and streaming readers for directories of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.functions.text import remove_suffix
from millrace.session import FILE_MEMORY_DAYS_CONF, get_tuning_value
from millrace.storage import HadoopFileSystem

# Columns that sort text file splits into arrival order.
FILE_ORDER_COLS = ("received_at", "file_path", "file_block_start")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the UTF-8 files under ``input_dir`` into a ``line`` column, one row per line.

    LF and CRLF are line terminators; a standalone CR is not.
    """
    return spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        _line_column()
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, splitting them as ``read_lines`` does.

    ``FILE_ORDER_COLS`` identify each line's source. ``received_at`` is the file modification time.
    """
    text_df = _build_stream_reader(spark, batch_bytes).text(input_dir, lineSep="\n")
    received_at = F.col("_metadata.file_modification_time").alias("received_at")
    return text_df.select(
        _line_column(), received_at, "_metadata.file_path", "_metadata.file_block_start"
    )


def read_record_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream records from files as they arrive under ``input_dir``.

    Files are processed oldest first, about ``batch_bytes`` per micro-batch, or all available files
    if unset. Rows may be unordered within a micro-batch, but later files must hold later records.
    """
    return (
        _build_stream_reader(spark, batch_bytes)
        .schema(schema)
        .format(file_format)
        .load(input_dir)
    )


def read_output_stream(
    spark: SparkSession, output_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream an upstream job's output from ``output_dir``, even if that job has not started yet."""
    HadoopFileSystem(spark, output_dir).make_folder(output_dir)
    return spark.readStream.schema(schema).parquet(output_dir, recursiveFileLookup=True)


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest one.
    max_file_age = f"{get_tuning_value(spark, FILE_MEMORY_DAYS_CONF)}d"
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_file_age)
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def _line_column() -> Column:
    return remove_suffix(F.col("value"), "\r").alias("line")
